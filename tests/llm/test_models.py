"""Tests for the masked language model and the HTML block labeller."""

import html
import random
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
)
from tickloom.llm import extraction, language_model
from tickloom.llm.language_model import score_pseudo_likelihood, train_masked_model


def assert_gradient_matches_numerical(
    gradient: np.ndarray, weights: np.ndarray, loss: Callable[[], float]
) -> None:
    direction = np.random.default_rng(1).normal(size=weights.shape) * 1e-7
    weights += direction
    loss_plus = loss()
    weights -= 2 * direction
    loss_minus = loss()
    weights += direction
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * direction).sum(), rel=1e-4
    )


@pytest.mark.parametrize("classes_used", [language_model.NUM_CLASSES, 49, 48])
def test_masked_model_gradient_matches_finite_differences(classes_used):
    rng = np.random.default_rng(0)
    num_classes = language_model.NUM_CLASSES
    num_members = language_model.MEMBERS
    weights = language_model.initial_weights(
        np.ones((num_classes, num_members)), 0
    ).astype(float)
    weights += rng.normal(0, 0.1, len(weights))
    contexts = rng.integers(9, size=(200, 6))
    targets = rng.integers(classes_used * num_members, size=200)

    def loss() -> float:
        return -language_model.log_probabilities(weights, contexts, targets).mean()

    assert_gradient_matches_numerical(
        language_model.compute_gradient(weights, contexts, targets), weights, loss
    )


def test_chunked_adam_step_matches_reference_adam():
    weights = language_model.initial_weights(
        np.ones((language_model.NUM_CLASSES, language_model.MEMBERS)), 0
    ).astype(float)
    expected = weights.copy()
    lr_scales = np.ones_like(weights)
    adam_state = np.zeros((2, len(weights)))
    m = 0
    v = 0
    for member_layer in language_model._unpack_layers(lr_scales)[-2:]:
        member_layer[:] = language_model._MEMBER_LR_SCALE
    for gradient in np.random.default_rng(0).normal(0, 1e-4, (3, len(weights))):
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        expected -= 0.01 * lr_scales * m / (np.sqrt(v) + 1e-6)
        language_model.adam_step(weights, gradient, adam_state, 0.01)
    np.testing.assert_allclose(weights, expected, atol=1e-10)


def test_approx_exp_is_close_to_numpy_exp():
    values = np.linspace(-900, 0, 1_000_001, dtype=np.float32)
    np.testing.assert_allclose(
        language_model.approx_exp_inplace(values.copy()),
        np.exp(values),
        rtol=0,
        atol=1e-5,
    )


def make_word_pair_text(seed: int, num_pairs: int = 150) -> str:
    """Generate random word pairs, so each word is predictable only from its left or its right neighbour."""
    return " ".join(
        f"a{n} b{n}" for n in random.Random(seed).choices(range(20), k=num_pairs)
    )


def test_masked_model_uses_bidirectional_context_on_unseen_text(spark):
    model = train_masked_model(
        documents(spark, [(n, make_word_pair_text(n)) for n in range(1500)]),
        mask_share=1.0,
    )
    shuffled_text = " ".join(
        random.Random(0).sample(make_word_pair_text(9999).split(), 300)
    )
    unseen_df = documents(spark, [(0, make_word_pair_text(9999)), (1, shuffled_text)])
    ordered, shuffled = sorted(score_pseudo_likelihood(unseen_df, model).collect())
    # With left context only, every other word has 20 equally likely values, giving a perplexity of sqrt(20).
    assert ordered.perplexity < 1.5 < 20**0.5 < 40 < shuffled.perplexity
    assert shuffled.context_gain < 0 < ordered.context_gain


def test_rare_word_join_preserves_scores_and_handles_edge_cases(spark):
    rows = [
        (
            n,
            f"{make_random_text(n, 400, 1100)} {make_random_text(-n, 3, 400).replace('w', 'rare')}",
        )
        for n in range(1, 300)
    ]
    docs = documents(
        spark,
        rows
        + [
            (None, text)
            for text in [
                *EDGE_CASE_TEXTS,
                "twice",
                "twice",
                make_random_text(0, 30_000, 1100),
            ]
        ],
    )
    docs = docs.coalesce(1).sortWithinPartitions("doc_id", "text")
    models = [
        train_masked_model(docs, merges=1, max_common_words=limit)
        for limit in (1 << 22, 5000)
    ]
    assert 1023 < len(models[1].common_words) < len(models[0].common_words)
    baseline, joined = (
        score_pseudo_likelihood(docs, model).orderBy("doc_id", "log_likelihood")
        for model in models
    )
    baseline, joined = baseline.collect(), joined.collect()
    assert [row.log_likelihood for row in joined] == pytest.approx(
        [row.log_likelihood for row in baseline]
    )
    assert [row[1:4] for row in baseline if not row.n_words] == [(0, 0.0, None)] * 3
    assert (len(baseline), max(row.n_words for row in baseline)) == (
        docs.count(),
        30_000,
    )


def test_masked_model_is_partition_invariant_and_matches_reference_scores(
    spark, request
):
    docs = documents(spark, [(n, make_word_pair_text(n)) for n in range(500)])
    model = train_masked_model(docs.coalesce(1), merges=2, mask_share=0.9)
    request.getfixturevalue("small_arrow_batches")
    assert train_masked_model(
        docs.repartition(32), merges=2, mask_share=0.9
    ).weights == pytest.approx(model.weights)

    # All 40 words are frequent enough to get their own input ID and output class, both equal to the word's rank.
    words = language_model._split_punctuated_words(
        pa.array([make_word_pair_text(9999)])
    )
    ranks = [
        model.common_words.tolist().index(key)
        for key in language_model._hash_words(words)
    ]
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        language_model._unpack_layers(model.weights.astype(float))[:5]
    )
    padded = [-1] * 3 + ranks + [-1] * 3
    expected = 0.0
    for pos, rank in enumerate(ranks):
        context = embeddings[padded[pos : pos + 3] + padded[pos + 4 : pos + 7]].ravel()
        exp_logits = np.exp(
            output_weights @ np.maximum(context @ hidden_weights + hidden_bias, 0)
            + output_bias.ravel()
        )
        expected += np.log(
            exp_logits[rank]
            / exp_logits.sum()
            * model.common_counts[rank]
            / (model.common_counts[rank] + 1)
        )
    scored = score_pseudo_likelihood(
        documents(spark, [(0, make_word_pair_text(9999))]), model
    ).first()
    assert scored.log_likelihood == pytest.approx(expected, abs=1e-3)


def test_masked_model_context_gain_partition_invariance_and_scores_on_sample_data(
    spark, data_root
):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = train_masked_model(docs.coalesce(1))
    repartitioned_model = train_masked_model(docs.repartition(211))
    assert repartitioned_model.weights == pytest.approx(model.weights)
    assert min(model.held_out_losses) < model.held_out_losses[0]
    scores = {row.doc_id: row for row in score_pseudo_likelihood(docs, model).collect()}
    assert sum(row.context_gain for row in scores.values()) > 0.358 * sum(
        row.n_words for row in scores.values()
    )

    def get_word_hashes(texts: list[str]) -> list[int]:
        return language_model._hash_words(
            language_model._split_punctuated_words(pa.array(texts))
        ).tolist()

    def softmax_prob(logits: np.ndarray, index: int) -> float:
        return np.exp(logits[index]) / np.exp(logits).sum()

    texts = dict(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    word_counts = Counter(get_word_hashes(list(texts.values())))
    vocab_outputs = dict(zip(model.vocabulary, model.word_outputs))
    output_ids = {
        key: vocab_outputs.get(key, language_model._fallback_outputs(key))
        for key in word_counts
    }
    output_counts = Counter()
    for key, count in word_counts.items():
        output_counts[output_ids[key]] += count
    assert (
        sum(
            count == output_counts[output_ids[key]]
            for key, count in word_counts.items()
        )
        > 1000
    )

    input_ids = {key: rank for rank, key in enumerate(model.vocabulary[:1023])}
    layers = language_model._unpack_layers(model.weights.astype(float))
    (
        embeddings,
        hidden_weights,
        hidden_bias,
        class_weights,
        class_bias,
        member_weights,
        member_bias,
    ) = layers
    for doc_id in sorted(texts)[:10]:
        keys, expected = get_word_hashes([texts[doc_id]]), 0.0
        padded = (
            [-1] * 3
            + [input_ids.get(key, 1023 + key % 2048) for key in keys]
            + [-1] * 3
        )
        for pos, key in enumerate(keys):
            context = embeddings[
                padded[pos : pos + 3] + padded[pos + 4 : pos + 7]
            ].ravel()
            hidden = np.maximum(context @ hidden_weights + hidden_bias, 0)
            class_id, member_id = divmod(output_ids[key], language_model.MEMBERS)
            expected += np.log(
                softmax_prob(class_weights @ hidden + class_bias[:, 0], class_id)
            )
            expected += np.log(word_counts[key] / (output_counts[output_ids[key]] + 1))
            if class_id >= 48:
                expected += np.log(
                    softmax_prob(
                        member_weights[class_id - 48] @ hidden
                        + member_bias[class_id - 48, :, 0],
                        member_id,
                    )
                )
        assert scores[doc_id].log_likelihood == pytest.approx(expected, rel=1e-5)


def test_prose_perplexity_is_between_repeated_words_and_keyword_lists(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    text = F.col("text")
    category = (
        F.when(text.contains(" | "), "list")
        .when(text.rlike(r"( \S+)\1{9}"), "repeats")
        .otherwise("prose")
    )
    scored_df = language_model.pseudo_likelihood_scores(
        spark, str(data_root / "sf0.01")
    ).join(docs, "doc_id")
    medians = dict(scored_df.groupBy(category).agg(F.median("perplexity")).collect())
    assert 2 * medians["repeats"] < medians["prose"] < medians["list"] / 2


def test_batched_logits_match_reference_bidirectional_lstm():
    rng = np.random.default_rng(0)
    *lstm_weights, output_bias = weights = [
        5.0 * w.astype(float) for w in extraction.init_weights(rng)
    ]
    lengths = np.array([3, 0, 40, 1, 3, 17])
    features = rng.normal(0, 0.3, (lengths.sum(), extraction.NUM_FEATURES))

    def run_lstm(blocks: np.ndarray, direction: int) -> np.ndarray:
        input_weights, recurrent_weights, bias, output_weights = (
            w[direction] for w in lstm_weights
        )
        cell = 0
        hidden = np.zeros(len(recurrent_weights))
        outputs = []
        for block in blocks:
            *gates, candidate = np.split(
                block @ input_weights + hidden @ recurrent_weights + bias[0], 4
            )
            input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            hidden = output_gate * np.tanh(cell)
            outputs.append(hidden @ output_weights[:, 0])
        return np.array(outputs)

    pages = np.split(features, np.cumsum(lengths)[:-1])
    expected = np.concatenate(
        [
            run_lstm(page, 0) + run_lstm(page[::-1], 1)[::-1] + output_bias
            for page in pages
        ]
    )
    assert extraction.run_network(weights, features, lengths)[0] == pytest.approx(
        expected
    )


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [5.0 * w.astype(float) for w in extraction.init_weights(rng)]
    features = rng.random((9, extraction.NUM_FEATURES))
    lengths = np.array([2, 0, 6, 1])
    labels = np.array([1, 0, -1, 1, 1, 0, 0, 1, 0])

    def loss() -> float:
        logits = extraction.run_network(weights, features, lengths)[0]
        return (np.logaddexp(0, logits) - labels * logits)[labels >= 0].mean()

    logits, gradients = extraction.run_network(weights, features, lengths, labels)
    for gradient, weight in zip(gradients, weights):
        assert_gradient_matches_numerical(gradient, weight, loss)
    assert extraction.run_network(weights, features[2:8], np.array([6]))[
        0
    ] == pytest.approx(logits[2:8])


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>un<b>bro</b>ken<br>line<p>next", ["unbroken line", "next"]),
        ("a &amp;lt; b &#x41;&nbsp;\n 1 < 2 &am", ["a &lt; b A 1 < 2 &am"]),
        (
            '<SCRIPT>"</p>"</SCRIPT><!-- <p>no --><a title="a > b">yes</a><style>cut off',
            ["yes"],
        ),
        ("</div></p><svg/><ul><li>one<li>two</ul><img alt='", ["one", "two"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "references", "hidden", "unbalanced", "endless reference", "deep"],
)
def test_parse_blocks_handles_malformed_html(page, blocks):
    assert [block.text for block in extraction.parse_blocks(page, {})] == blocks


def make_synthetic_page(seed: int, layout: int) -> tuple[str, str]:
    """Return a page's HTML and main text. Layout 0 uses HTML5 tags, 1 uses class names and 2 has no semantic hints."""
    rng = random.Random(seed)
    title = make_random_text(seed, 5)
    paragraphs = [
        make_random_text(seed + n, rng.randrange(25, 90))
        for n in range(rng.randrange(3, 9))
    ]
    links = "".join(
        f'<li><a href="/{n}">{make_random_text(n, 2)}</a></li>' for n in range(5)
    )
    boilerplate = make_random_text(-seed, 12)
    first, *rest = (f"<p>{text}</p>" for text in paragraphs)
    first = f"<h1>{title}</h1>{first}"
    rest = "".join(rest)
    layouts = [
        f"<header>{boilerplate}</header><nav><ul>{links}</ul></nav><main><article>{first}<aside>{boilerplate}</aside>{rest}"
        f'<section id="comments"><p>{make_random_text(seed + 99, 60)}</p></section></article></main><footer>{boilerplate}</footer>',
        f'<div class="cookie-notice">{boilerplate}</div><ul class="menu">{links}</ul><div class="post has-sidebar">{first}'
        f'<div class="adSlot">{boilerplate}</div>{rest}<form><label>{boilerplate}</label></form></div><div id="foot">{boilerplate}</div>',
        f"<div><ul>{links}</ul></div><div>{first}{rest}</div><div>{boilerplate}</div>",
    ]
    return (
        f"<html><head><title>{title}</title></head><body>{layouts[layout]}",
        " ".join([title, *paragraphs]),
    )


def test_extracts_main_text_from_unseen_and_edge_case_pages(spark):
    schema = "page_id long, html string, text string"
    train_df = spark.createDataFrame(
        [(n, *make_synthetic_page(n, n % 3)) for n in range(90)], schema
    )
    weights = extraction.train_block_labeller(train_df)
    long_text = [make_random_text(n, 20) for n in range(3000)]
    cases = [make_synthetic_page(1000 + n, n % 3) for n in range(60)] + [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
    ] * 2
    cases.append(("<article><p>" + "<p>".join(long_text), " ".join(long_text)))
    pages = spark.createDataFrame([(None, *case) for case in cases], schema).withColumn(
        "expected", F.col("text")
    )
    rows = extraction.extract_main_text(pages, weights).collect()
    assert (
        [row.text for row in rows]
        == [row.expected for row in rows]
        == [text for _, text in cases]
    )


def test_extracts_main_text_from_sample_pages_and_generalizes_to_new_layouts(
    spark, data_root
):
    data_dir, expected = data_root / "sf0.01", []
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(extraction.page_main_text(spark, str(data_dir)).collect()) == sorted(
        expected
    )

    weights = extraction.train_block_labeller(
        spark.read.parquet(f"{data_dir}/pages.parquet")
    )
    synthetic_df = spark.createDataFrame(
        [make_synthetic_page(n, n % 3) for n in range(60)],
        "html string, expected string",
    )
    assert (
        extraction.extract_main_text(synthetic_df, weights)
        .filter(F.col("text") == F.col("expected"))
        .count()
        >= 57
    )


# Layouts whose tag, class or ID names suggest boilerplate around main text. A and B are the article's halves; X is boilerplate.
MISLEADING_LAYOUTS = [
    '<div class="content-sidebar-wrap"><article>{A}{B}</article><div class="sidebar">{X}</div></div>',
    '<article class="post comments-open">{A}{B}<div id="comments">{X}</div></article>',
    '<form id="aspnetForm"><div id="content">{A}{B}</div><div id="footer">{X}</div></form>',
    '<article>{A}<section id="related-work">{B}</section><section id="related-posts">{X}</section></article>',
    '<div class="menu-push"><div class="ad-free"><main>{A}<div class="ad">{X}</div>{B}</main></div></div>',
    '<div class="widget"><div class="entry">{A}{B}<p><a class="share">Share it</a></div></div><form>{X}</form>',
    '<article>{A}{B}</article><div id="comments"><article class="comment">{X}{X}{X}</article></div>',
]


def test_keeps_article_and_drops_boilerplate_in_misleading_layouts(spark, data_root):
    cases = []
    for seed, layout in enumerate(MISLEADING_LAYOUTS * 3):
        texts = [
            make_random_text(10 * seed + n, num_words)
            for n, num_words in enumerate([5, 60, 2, 30, 3, 45, 80])
        ]
        first_half = (
            '<h1>{}</h1><p>{} <span class="share-price">{}</span> {}</p>'.format(*texts)
        )
        second_half = '<h2 id="side-effects">{}</h2><p>{}</p><p>{}</p>'.format(
            *texts[4:]
        )
        body = layout.format(
            A=first_half, B=second_half, X=f"<p>{make_random_text(-seed, 70)}</p>"
        )
        cases.append(
            (
                f'<ul class="menu"><li><a href="/">Home</a></ul>{body}',
                " ".join(texts),
                layout,
            )
        )
    weights = extraction.train_block_labeller(
        spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    )
    pages = spark.createDataFrame(cases, "html string, expected string, layout string")
    rows = extraction.extract_main_text(pages, weights).collect()
    assert [row.layout for row in rows if row.text != row.expected] == []


def test_models_train_on_empty_input_and_return_no_rows(spark):
    docs = documents(spark, [])
    assert score_pseudo_likelihood(docs, train_masked_model(docs)).collect() == []
    pages = docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"})
    assert (
        extraction.extract_main_text(
            pages, extraction.train_block_labeller(pages)
        ).collect()
        == []
    )
