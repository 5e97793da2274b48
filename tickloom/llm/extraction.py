"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM (after Leonhardt et al., 2020).

A page is split into leaf blocks: the text between block-level tags. A block's features are the tags and class names on
its DOM path, its hashed words and its size. The network reads the page's blocks in both directions, so every prediction
can use the whole page as context.

No manual labels are needed. Weak labels are derived from semantic markup, which is randomly masked during training so
that the network generalizes to pages without it.

Class names and ids are only hints: "sidebar" may also name the wrapper of the whole article. An element with such a
hint starts a *region*, and one feature indicates whether a block is in the region most likely to hold the article.
Blocks whose names and content disagree are left unlabelled, and training pages are often augmented with a misleading
wrapper.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.words import NON_ALPHANUMERIC, slice_batches, split_words

# Parsing

# Matches a comment, a non-rendered element, a tag with its attributes, or a declaration. Each may be truncated.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A numeric character reference long enough to risk Python's int conversion limit. Treated as an invalid character.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Inline elements (which do not end a block), void elements, and the open elements each start tag implicitly closes.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    "body": {"head"},
}

# Tags, and keywords in class names, ids and roles, that identify boilerplate, page chrome and article content.
_BOILERPLATE_TAGS = set("aside button dialog footer menu nav select".split())
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_PAGE_CHROME_NAMES = {"form", "head", "header", "search"}
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_MAIN_NAMES = {"content", "main"}

# The ids of these tags are usually title slugs, so they are ignored unless every word is a layout keyword.
_HEADING_AND_SECTION_TAGS = set("h1 h2 h3 h4 h5 h6 section".split())
_LAYOUT_NAMES = _BOILERPLATE_NAMES.union(
    _PAGE_CHROME_NAMES,
    _ARTICLE_NAMES,
    _MAIN_NAMES,
    "area articles bar block bottom box container left links list page posts reader right section site stories top "
    "user wrap wrapper".split(),
)

# The low bits of a path are role flags of the enclosing elements. FURNITURE is a boilerplate tag or hidden element,
# FRAME is page chrome such as a header outside the article, and HINT is a form or a name that suggests boilerplate.
FURNITURE = 1
FRAME = 2
HINT = 4
ARTICLE = 8
MAIN = 16
_ROLE_BITS = 5
_PATH_BITS = 75
_LEAF_BITS = 16
_WORD_CELLS = 32
_MEASURES = 5
_MARKUP_BITS = _ROLE_BITS + _PATH_BITS + _LEAF_BITS
NUM_FEATURES = _MARKUP_BITS + _WORD_CELLS + _MEASURES
_INHERITED_MASK = (1 << (_ROLE_BITS + _PATH_BITS)) - 1


class TextBlock(NamedTuple):
    """A contiguous span of text between block-level tags.

    Attributes:
        path: bitmask encoding the enclosing elements.
        linked: number of characters inside links.
        in_core: whether the block is in the container whose paragraphs hold the article region's most non-link text.
        at_home: whether the block is in the article region.
    """

    text: str
    path: int
    linked: int
    in_core: bool
    at_home: bool


def _encode_element(tag: str, attributes: str) -> int:
    """Encode an element as a bitmask of its role flags and its hashed tag and names."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if (
        tag in _HEADING_AND_SECTION_TAGS
        and not set(map(str.lower, _NAME_WORDS.findall(attrs.get("id", ""))))
        <= _LAYOUT_NAMES
    ):
        del attrs["id"]
    identifiers = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    word_sets = [
        {word.lower() for word in _NAME_WORDS.findall(identifier)}
        for identifier in identifiers
    ]
    # "has-sidebar" describes a layout and "tag-social" a topic; neither names the element itself.
    word_sets = [
        words
        for words in word_sets
        if not {"has", "with", "no", "tag", "category"} & words
    ]
    names = set().union(*word_sets)
    # "post comments-open" identifies an article, but "post-comments" does not.
    content_names = {tag}.union(
        *(
            words
            for words in word_sets
            if not words & (_BOILERPLATE_NAMES | _PAGE_CHROME_NAMES)
        )
    )
    is_hidden = (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    if tag in ("html", "body"):
        bits = 0
    elif is_hidden or tag in _BOILERPLATE_TAGS:
        bits = FURNITURE
    else:
        bits = (
            ARTICLE
            if content_names & _ARTICLE_NAMES
            else MAIN if content_names & _MAIN_NAMES else 0
        )
        if tag == "form" or names & _BOILERPLATE_NAMES:
            bits |= HINT
        elif tag == "header" or (names & _PAGE_CHROME_NAMES and not bits):
            bits = FRAME
    for name in (f"<{tag}", *names):
        bits |= 1 << (_ROLE_BITS + zlib.crc32(name.encode()) % _PATH_BITS)
    return bits | 1 << (_ROLE_BITS + _PATH_BITS + zlib.crc32(tag.encode()) % _LEAF_BITS)


def parse_blocks(html: str, tag_cache: dict[tuple[str, str], int]) -> list[TextBlock]:
    """Parse a page into text blocks, decoding character references and collapsing whitespace.

    Malformed markup is tolerated. ``tag_cache`` caches encoded start tags across pages.
    """
    parts = _MARKUP.split(_OVERLONG_CHAR_REFERENCE.sub("�", html))
    raw_blocks = []
    text_buffer = [parts[0]]
    link_chars = 0
    in_link = False
    # Each stack entry is (tag, path, element id, id of the element that starts its region). ``block_ranges`` holds
    # each element's half-open range of block indices.
    stack = [("", 0, 0, 0), ("", 0, 0, 0)]
    block_ranges = [[0, None]]
    open_counts = defaultdict(int)
    article_signals = defaultdict(set)
    # A hint on an inline element never ends a block, and applies only if the block has no text outside that element.
    inline_hint_tag = None
    has_unhinted_text = bool(parts[0].strip())

    def pop_element() -> str:
        tag, _, element_id, _ = stack.pop()
        open_counts[tag] -= 1
        block_ranges[element_id][1] = len(raw_blocks)
        return tag

    for name, attributes, text in zip(
        [*parts[2::4], "/"], [*parts[3::4], ""], [*parts[4::4], ""]
    ):
        if name:
            is_end_tag, tag = name[0] == "/", name.lstrip("/").lower()
            bits = 0 if is_end_tag else tag_cache.get((tag, attributes))
            if bits is None:
                bits = tag_cache[tag, attributes] = _encode_element(tag, attributes)
            if tag == "a":
                in_link = not is_end_tag
            if tag == "br":
                text_buffer.append(" ")
            elif (
                tag not in _INLINE_TAGS
                or open_counts[tag]
                or (
                    bits & FURNITURE
                    and not open_counts["pre"]
                    and tag not in _VOID_TAGS
                )
            ):
                if text_buffer and (
                    block_text := " ".join("".join(map(unescape, text_buffer)).split())
                ):
                    _, path, _, region = stack[-1]
                    path, region = (
                        (path, region) if has_unhinted_text else (path | HINT, None)
                    )
                    raw_blocks.append(
                        (
                            block_text,
                            path,
                            min(link_chars, len(block_text)),
                            stack[-2][2],
                            region,
                        )
                    )
                text_buffer = []
                link_chars = 0
                inline_hint_tag = None
                has_unhinted_text = False
                if is_end_tag:
                    in_link = in_link and tag in _INLINE_TAGS
                    while open_counts[tag] and pop_element() != tag:
                        continue
                else:
                    while tag not in _INLINE_TAGS and stack[-1][
                        0
                    ] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                        pop_element()
                    path = stack[-1][1] & _INHERITED_MASK
                    if path & ARTICLE:
                        bits &= ~FRAME
                    if tag in ("main", "article"):
                        path &= ~(FRAME | FURNITURE) if tag == "main" else ~FRAME
                    if tag not in _VOID_TAGS:
                        region = len(block_ranges) if bits & HINT else stack[-1][3]
                        if bits & (ARTICLE | MAIN) or tag == "h1":
                            article_signals[region].add(bits & (ARTICLE | MAIN))
                        stack.append((tag, path | bits, len(block_ranges), region))
                        block_ranges.append([len(raw_blocks), None])
                        open_counts[tag] += 1
            elif is_end_tag and tag == inline_hint_tag:
                inline_hint_tag = None
            elif bits & HINT and not open_counts["pre"] and tag not in _VOID_TAGS:
                inline_hint_tag = inline_hint_tag or tag
        if text:
            text_buffer.append(text)
            link_chars += in_link * len(text)
            has_unhinted_text = has_unhinted_text or not (
                inline_hint_tag or text.isspace()
            )
    return _build_blocks(raw_blocks, block_ranges, article_signals)


def _build_blocks(
    raw_blocks: list[tuple], block_ranges: list[list], article_signals: dict[int, set]
) -> list[TextBlock]:
    """Build blocks from the (text, path, link characters, container, region) tuples of a fully parsed page.

    The article region is the one with the highest score: its non-link text length, tripled for each of the three
    article signals that start in it (a headline, an article element and a main element). Regions other than the root,
    region 0, need at least one signal and have their score divided by five.
    """
    non_link_chars = defaultdict(lambda: defaultdict(int))
    for text, path, link_chars, container, region in raw_blocks:
        if not path & (FURNITURE | FRAME) and (region == 0 or article_signals[region]):
            non_link_chars[region][container] += len(text) - link_chars

    def score_region(region: int) -> float:
        return (
            sum(non_link_chars[region].values())
            * 3 ** len(article_signals[region])
            / (5 if region else 1)
        )

    article_region = max(non_link_chars, key=score_region, default=0)
    container_chars = non_link_chars[article_region]
    core_range = (
        range(len(raw_blocks))[
            slice(*block_ranges[max(container_chars, key=container_chars.get)])
        ]
        if container_chars
        else ()
    )
    return [
        TextBlock(*block[:3], i in core_range, block[-1] == article_region)
        for i, block in enumerate(raw_blocks)
    ]


def derive_weak_labels(blocks: list[TextBlock]) -> list[int]:
    """Label each block from its markup: 1 for main text, 0 for anything else, and -1 if ambiguous."""
    eligible = [
        block.at_home and not block.path & (FURNITURE | FRAME) for block in blocks
    ]
    content_role = next(
        (
            role
            for role in (ARTICLE, MAIN)
            if any(block.path & role for block in compress(blocks, eligible))
        ),
        0,
    )

    def label_block(block: TextBlock) -> int:
        if content_role:
            label = (
                1
                if block.path & content_role
                else -1 if block.path & MAIN and block.in_core else 0
            )
        else:
            label = int(block.in_core and 2 * block.linked <= len(block.text))
        return -1 if label and block.path & HINT else label

    return [
        label_block(block) if is_eligible else 0
        for block, is_eligible in zip(blocks, eligible)
    ]


def _extract_features(pages: list[list[TextBlock]]) -> np.ndarray:
    """Return one feature row per block of ``pages``: path bits, hashed word frequencies and five scalar features."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return np.zeros((0, NUM_FEATURES), np.float32)
    texts, paths, link_chars, *location_flags = zip(*blocks)
    packed_paths = np.frombuffer(
        b"".join(path.to_bytes(_MARKUP_BITS // 8, "little") for path in paths), np.uint8
    )
    words = split_words(pa.array(texts, pa.large_string()), NON_ALPHANUMERIC)
    buckets = words.owners * _WORD_CELLS + (
        words.hashes().view(np.int64) & (_WORD_CELLS - 1)
    )
    bag_of_words = np.bincount(buckets, minlength=len(blocks) * _WORD_CELLS).reshape(
        -1, _WORD_CELLS
    )
    lengths = np.array([len(text) for text in texts])
    page_idx = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    page_fraction = lengths / np.bincount(page_idx, lengths)[page_idx]

    features = np.empty((len(blocks), NUM_FEATURES), np.float32)
    features[:, :_MARKUP_BITS] = np.unpackbits(packed_paths, bitorder="little").reshape(
        -1, _MARKUP_BITS
    )
    features[:, _MARKUP_BITS:-_MEASURES] = (
        bag_of_words / np.maximum(words.counts, 1)[:, None]
    )
    features[:, -_MEASURES:] = np.column_stack(
        [
            np.log1p(words.counts) / 5,
            link_chars / lengths,
            page_fraction,
            *location_flags,
        ]
    )
    return features


# Model

_HIDDEN_UNITS = 16


def init_weights(rng: np.random.Generator) -> list[np.ndarray]:
    """Initialize the input, recurrent, bias and output weights of both directions, and the output bias.

    The four column groups are the input, forget and output gates, and the candidate cell state.
    """
    shapes = [
        (2, NUM_FEATURES, 4 * _HIDDEN_UNITS),
        (2, _HIDDEN_UNITS, 4 * _HIDDEN_UNITS),
        (2, 1, 4 * _HIDDEN_UNITS),
        (2, _HIDDEN_UNITS, 1),
        (1,),
    ]
    return [rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes]


def run_network(
    weights: list[np.ndarray],
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray | None = None,
) -> tuple[np.ndarray, list[np.ndarray] | None]:
    """Return each block's logit and, if ``labels`` is given, the gradients of the mean cross-entropy loss.

    Blocks labelled -1 are excluded from the loss. ``lengths`` splits the rows of ``features`` into pages. Pages are
    batched as packed sequences, longest first, so timestep ``t`` is one slice of rows holding the t-th block from the
    start, and from the end, of every page that is long enough.
    """
    w_input, w_recurrent, bias, w_output, output_bias = weights
    length_order = np.argsort(-lengths, kind="stable")
    first_rows = (np.cumsum(lengths) - lengths)[length_order]
    last_rows = (np.cumsum(lengths) - 1)[length_order]
    batch_sizes = np.searchsorted(
        -lengths[length_order], -np.arange(lengths.max(initial=0))
    )
    offsets = np.append(0, np.cumsum(batch_sizes))
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    page_idx = np.arange(len(features)) - offsets[timesteps]
    packed_order = np.array(
        [first_rows[page_idx] + timesteps, last_rows[page_idx] - timesteps]
    )
    # Row index of each block's previous timestep; the extra row at the end holds the zero initial state.
    prev_rows = np.where(
        timesteps > 0, offsets[timesteps - 1] + page_idx, len(features)
    )
    steps = [slice(start, end) for start, end in pairwise(offsets.tolist())]

    inputs = features[packed_order]
    gates = inputs @ w_input + bias
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    cells, hidden = np.zeros((2, 2, len(features) + 1, _HIDDEN_UNITS), gates.dtype)
    for step in steps:
        gates[:, step] += hidden[:, prev_rows[step]] @ w_recurrent
        gates[:, step, : 3 * _HIDDEN_UNITS] = 0.5 + 0.5 * np.tanh(
            0.5 * gates[:, step, : 3 * _HIDDEN_UNITS]
        )
        candidate[:, step] = np.tanh(candidate[:, step])
        cells[:, step] = (
            forget_gate[:, step] * cells[:, prev_rows[step]]
            + input_gate[:, step] * candidate[:, step]
        )
        hidden[:, step] = output_gate[:, step] * np.tanh(cells[:, step])
    logits = (
        np.bincount(
            packed_order.ravel(), (hidden[:, :-1] @ w_output).ravel(), len(features)
        )
        + output_bias
    )
    if labels is None:
        return logits, None

    errors = (
        (0.5 + 0.5 * np.tanh(0.5 * logits) - labels)
        * (labels >= 0)
        / max(np.count_nonzero(labels >= 0), 1)
    )
    grad_logits = errors[packed_order][:, :, None].astype(gates.dtype)
    grad_cells = np.zeros_like(cells)
    grad_hidden = np.zeros_like(hidden)
    grad_hidden[:, :-1] = grad_logits * w_output.mT
    tanh_cells = np.tanh(cells[:, :-1])
    dh_dc = output_gate * (1 - tanh_cells**2)
    gate_derivatives = [
        candidate * input_gate * (1 - input_gate),
        cells[:, prev_rows] * forget_gate * (1 - forget_gate),
        tanh_cells * output_gate * (1 - output_gate),
        input_gate * (1 - candidate**2),
    ]
    grad_gates = np.concatenate(gate_derivatives, axis=2)
    for step in reversed(steps):
        grad_cell = grad_cells[:, step] + grad_hidden[:, step] * dh_dc[:, step]
        grad_gates[:, step] *= np.concatenate(
            [grad_cell, grad_cell, grad_hidden[:, step], grad_cell], axis=2
        )
        grad_cells[:, prev_rows[step]] = grad_cell * forget_gate[:, step]
        grad_hidden[:, prev_rows[step]] += grad_gates[:, step] @ w_recurrent.mT
    return logits, [
        inputs.mT @ grad_gates,
        hidden[:, prev_rows].mT @ grad_gates,
        grad_gates.sum(axis=1, keepdims=True),
        hidden[:, :-1].mT @ grad_logits,
        errors.sum(keepdims=True),
    ]


def _augment_page(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly augment a page so that the network does not overfit to one site template.

    Augmentations include cropping, permuting tag and class name features, masking role flags, replacing ARTICLE with
    MAIN, wrapping some blocks in boilerplate, and wrapping the whole page in an element with a misleading name.
    """
    if rng.random() < 0.25:
        start = rng.integers(len(labels))
        crop = slice(start, start + rng.integers(1, 9))
        features, labels = features[crop], labels[crop]
    features = features.astype(np.float32)
    labels = labels.copy()
    if rng.random() < 0.5:
        name_features = features[:, _ROLE_BITS:_MARKUP_BITS]
        name_features[:] = rng.permutation(name_features, axis=1)
    if rng.random() < 0.2:
        features[:, :_ROLE_BITS] = 0
    else:
        hint_col, region_col = HINT.bit_length() - 1, -1
        article_and_main = features[:, hint_col + 1 : _ROLE_BITS]
        if rng.random() < 0.3 and article_and_main[:, 0].any():
            article_and_main[:] = article_and_main[:, :1] * [0, 1]
        if article_and_main.any() and rng.random() < 0.3:
            features[:, -_MEASURES:region_col] = rng.permutation(
                features[:, -_MEASURES:region_col]
            )
        wrapped = np.flatnonzero(rng.random(len(labels)) < 0.2)
        roles = rng.integers(hint_col + 1, size=len(wrapped))
        (
            features[wrapped, roles],
            features[wrapped[roles == hint_col], region_col],
            labels[wrapped],
        ) = (1, 0, 0)
        if rng.random() < 0.35:
            features[:, hint_col] = 1
    return features, labels


def fit_network(
    examples: list[tuple[np.ndarray, np.ndarray]], steps: int, seed: int
) -> list[np.ndarray]:
    """Run ``steps`` Adam updates on augmented ``examples``, each a (features, labels) pair, and return the weights."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if examples else 0):
        features, labels = zip(
            *(
                _augment_page(*examples[i], rng)
                for i in rng.integers(len(examples), size=16)
            )
        )
        lengths = np.array([len(seq_labels) for seq_labels in labels])
        _, grads = run_network(
            weights, np.concatenate(features), lengths, np.concatenate(labels)
        )
        learning_rate = (
            0.03 * (1.05 - step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return weights


# Jobs


def train_block_labeller(
    pages: DataFrame,
    max_sequences: int = 2000,
    sequence_length: int = 48,
    steps: int = 400,
    seed: int = 42,
) -> list[np.ndarray]:
    """Train the network on a sample of ``pages.html``, and return its weights.

    Pages are sampled by a hash of ``page_id`` and split into sequences of ``sequence_length`` blocks. At most
    ``max_sequences`` are collected to the driver. Null pages and pages without text are skipped; if no page has text,
    the weights are returned untrained.
    """

    def build_labelled_sequences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            tag_cache = {}
            for hash_bucket, html in zip(
                batch["lot"].to_pylist(), batch["html"].to_pylist()
            ):
                if blocks := parse_blocks(html, tag_cache):
                    split_points = range(sequence_length, len(blocks), sequence_length)
                    features = [
                        seq.tobytes()
                        for seq in np.split(
                            _extract_features([blocks]).astype(np.float16), split_points
                        )
                    ]
                    labels = [
                        seq.tobytes()
                        for seq in np.split(
                            np.array(derive_weak_labels(blocks), np.int8), split_points
                        )
                    ]
                    yield pa.record_batch(
                        {
                            "lot": [hash_bucket] * len(labels),
                            "features": features,
                            "labels": labels,
                        }
                    )

    pages = pages.select("page_id", F.col("html").cast("string")).filter(
        F.col("html").isNotNull()
    )
    sequences = (
        pages.select(
            F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))).alias("lot"),
            "html",
        )
        .filter(F.col("lot") < max_sequences)
        .mapInArrow(
            build_labelled_sequences, "lot long, features binary, labels binary"
        )
        .orderBy(F.xxhash64("lot", "features"))
        .limit(max_sequences)
        .collect()
    )
    examples = [
        (
            np.frombuffer(seq.features, np.float16).reshape(-1, NUM_FEATURES),
            np.frombuffer(seq.labels, np.int8),
        )
        for seq in sequences
    ]
    return fit_network(examples, steps, seed)


def extract_main_text(pages: DataFrame, weights: list[np.ndarray]) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks classified as main text, in order, joined by a single space.

    Pages are never truncated. A null page, or one without main text, yields an empty string. Rows are processed
    independently, so null and duplicate ids have no effect. Other columns are preserved, except that an existing
    ``text`` column is replaced. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def predict_main_text(html: pa.Array) -> pa.Array:
        texts = []
        for batch in slice_batches([pa.record_batch({"html": html})], "html"):
            tag_cache = {}
            parsed_pages = [
                parse_blocks(page or "", tag_cache)
                for page in batch["html"].to_pylist()
            ]
            lengths = np.array([len(blocks) for blocks in parsed_pages])
            logits, _ = run_network(weights, _extract_features(parsed_pages), lengths)
            for blocks, is_main_text in zip(
                parsed_pages, np.split(logits > 0, np.cumsum(lengths))
            ):
                texts.append(
                    " ".join(
                        block.text for block in compress(blocks, is_main_text.tolist())
                    ).encode()
                )
        return pa.array(texts, pa.string())

    return (
        pages.drop("text")
        .withColumn("text", predict_main_text(F.col("html").cast("string")))
        .drop("html")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the block labeller on the pages table, and extract the main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
