"""Credential detection and redaction using only built-in Spark functions.

Strong matches, such as a long value assigned to ``password``, are always reported. Weak matches, such as a username, an
endpoint or a four-digit PIN, are ambiguous on their own. They are reported only when a complementary match occurs
nearby in the same scope (a paragraph or a section of a configuration file).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.timelines import MAX_BROADCAST_ROWS
from tickloom.sources.storage import prepare_checkpoint_dir


class CredentialRule(NamedTuple):
    """A detection rule. Secret matches and non-secret matches (identifiers and endpoints) complement each other.

    ``clue`` is the key of the prefilter in ``_CLUES`` that every match of ``pattern`` satisfies.
    """

    name: str
    pattern: str
    clue: str
    is_secret: bool
    is_weak: bool


# Key names that identify each part of a credential in an assignment.
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSCODE_NAMES = "pwd|pass|passphrase|pin"
_ACCOUNT_NAMES = "user(?:_?name|_?id)?|login|client_?id"
_HOST_NAMES = "host|server"

_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]+"
_ASSIGNMENT = rf"(?i)({_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}({_VALUE})"
# A value may also contain symbols: any visible ASCII character except quotes, commas and semicolons.
_PASSWORD_CHAR = r"[!#-&(-+\--:<-~]"
_VALUE_WITH_SYMBOLS = rf"(?:{_VALUE})?+{_PASSWORD_CHAR}+"
_SYMBOL_ASSIGNMENT = rf"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}(?={_PASSWORD_CHAR}{{6}}){_VALUE_WITH_SYMBOLS}"
_PASSCODE = (
    rf"(?i)(?<![a-z])(?:{_PASSCODE_NAMES}){_ASSIGNMENT_OPERATOR}{_PASSWORD_CHAR}+"
    rf"|(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}(?!{_PASSWORD_CHAR}{{6}}){_VALUE_WITH_SYMBOLS}"
)
_URL_USER_INFO = r"(?<=://)[^\s:/@]*+:[^\s/]+(?=@)"
_SECRET_KEY = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])(?<![0-9a-f]{40})"
_ACCOUNT = rf"(?i)(?<![a-z])(?:{_ACCOUNT_NAMES}){_ASSIGNMENT_OPERATOR}[a-z0-9_.@-]+"
_ENDPOINT = rf"(?i)(?<![a-z])(?:[a-z]{{2,12}}+://|(?:{_HOST_NAMES}){_ASSIGNMENT_OPERATOR})[a-z0-9][a-z0-9.-]*(?::[0-9]+)?"

# Prefilters: a rule's pattern runs only on texts that pass its much cheaper prefilter. "has_sign" matches a ":" or "="
# that follows a key name, quote or space, or precedes the "//" of a URL. "has_long_run" matches 20 consecutive
# characters from "+" to "z", which covers all key characters; Java tests one range several times faster than a union.
_CLUES = {
    "has_sign": rf"""[:=](?://|(?<=(?i:{_SECRET_NAMES}|{_PASSCODE_NAMES}|{_ACCOUNT_NAMES}|{_HOST_NAMES}|["' ]).))""",
    "has_long_run": r"\A(?:[+-z]{0,19}+[^+-z])*+[+-z]{20}",
}

# Rule order breaks ties between spans with the same start offset.
RULES = [
    CredentialRule("assign", _ASSIGNMENT, "has_sign", is_secret=True, is_weak=False),
    CredentialRule(
        "access", r"AKIA[A-Z0-9]{16,}", "has_long_run", is_secret=False, is_weak=False
    ),
    CredentialRule(
        "hex", r"[0-9a-f]{24,}", "has_long_run", is_secret=True, is_weak=False
    ),
    CredentialRule(
        "symbolic", _SYMBOL_ASSIGNMENT, "has_sign", is_secret=True, is_weak=False
    ),
    CredentialRule(
        "userinfo", _URL_USER_INFO, "has_sign", is_secret=True, is_weak=False
    ),
    CredentialRule("passcode", _PASSCODE, "has_sign", is_secret=True, is_weak=True),
    CredentialRule("key", _SECRET_KEY, "has_long_run", is_secret=True, is_weak=True),
    CredentialRule("account", _ACCOUNT, "has_sign", is_secret=False, is_weak=True),
    CredentialRule("endpoint", _ENDPOINT, "has_sign", is_secret=False, is_weak=True),
]

# Rules whose matches secret_scan counts and includes in its digest.
BASE_RULE_NAMES = ["assign", "access", "hex"]

# Assigned values shorter than this are downgraded to weak "passcode" matches.
MIN_VALUE_LENGTH = 6

# A scope ends at a blank line or before a section header such as "[production]".
_SCOPE_DELIMITER = r"\n[ \t\r]*(?:\n|(?=\[[\w .-]{1,80}\][ \t\r]*\n))"

# Texts are split into chunks of this many code points before redaction.
_CHUNK_SIZE = 256


def find_credentials(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` (the ``xxhash64`` of the text) and credential ``spans`` for each document.

    Each span has ``start`` and ``end`` offsets in code points (zero-based, end exclusive), a ``kind`` (the rule name)
    and a ``linked`` flag. ``linked`` marks a weak match that was reported because a complementary match lies within
    ``max_distance`` code points in the same scope. Matches of one pattern are leftmost and non-overlapping; matches of
    different patterns may overlap. Spans are sorted by start offset, then by their order in ``RULES``.

    Null text is treated as empty and has no spans, and long texts are not truncated. Rows with null or duplicate IDs
    each get their own result. Other columns are ignored, and empty input returns no rows.
    """
    text = F.col("text")
    kind = F.col("kind")
    start = F.col("start")
    end = F.col("end")
    rule_names = [rule.name for rule in RULES]
    patterns = {rule.name: rule.pattern for rule in RULES} | {"break": _SCOPE_DELIMITER}

    def extract_matches(rule: CredentialRule) -> Column:
        return F.when(
            F.col(rule.clue), F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        ).otherwise(F.array())

    # Spark's regex extraction does not return offsets, so derive them from the lengths of the matches and the gaps
    # between them. Only texts with matches are split to measure the gaps.
    def zip_with_gaps(name: str) -> Column:
        gaps = F.when(
            F.size(name) > 0, F.slice(F.split(text, patterns[name]), 1, F.size(name))
        )
        pairs = F.zip_with(
            name,
            gaps,
            lambda match, gap: F.struct(
                match.alias("match"), F.length(gap).alias("gap")
            ),
        )
        return F.struct(F.lit(name).alias("kind"), pairs.alias("found"))

    prepare_checkpoint_dir(docs.sparkSession)
    scanned = (
        docs.select("doc_id", text.cast("string"))
        .withColumns(
            {name: text.rlike(prefilter) for name, prefilter in _CLUES.items()}
        )
        .withColumns({rule.name: extract_matches(rule) for rule in RULES})
        .withColumn(
            "break",
            F.when(
                F.size(F.concat(*rule_names)) > 0,
                F.regexp_extract_all(text, F.lit(_SCOPE_DELIMITER), 0),
            ),
        )
        .select(
            "doc_id",
            F.xxhash64(text).alias("text_hash"),
            F.array(*map(zip_with_gaps, patterns)).alias("kinds"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )

    too_short = (kind == "assign") & (
        F.length(F.regexp_extract("match", _ASSIGNMENT, 2)) < MIN_VALUE_LENGTH
    )
    rule_window = Window.partitionBy("row", kind).orderBy("place")
    doc_window = Window.partitionBy("row").orderBy(start)
    matches = (
        scanned.select("row", F.inline("kinds"))
        .select("row", "kind", F.posexplode("found").alias("place", "part"))
        .select("row", "kind", "place", "part.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(rule_window))
        .withColumn("start", end - F.length("match"))
        .withColumn("scope", F.count_if(kind == "break").over(doc_window))
        .filter(kind != "break")
        .select(
            "row",
            "scope",
            start,
            end,
            F.when(too_short, "passcode").otherwise(kind).alias("kind"),
        )
        .withColumn(
            "is_secret", kind.isin([rule.name for rule in RULES if rule.is_secret])
        )
        .withColumn("linked", kind.isin([rule.name for rule in RULES if rule.is_weak]))
    )

    # Bucketed range join: matches are compared only within shared buckets of ``max_distance`` code points, which keeps
    # the cost linear in text length even when a text has many weak matches.
    weak_matches = matches.filter(F.col("linked")).withColumn(
        "stretch",
        F.explode(
            F.sequence(F.floor(start / max_distance), F.floor(end / max_distance))
        ),
    )
    search_ranges = matches.select(
        "row",
        "scope",
        (~F.col("is_secret")).alias("is_secret"),
        (start - max_distance).alias("from"),
        (end + max_distance).alias("to"),
        F.explode(
            F.sequence(
                F.floor(start / max_distance) - 1, F.floor(end / max_distance) + 1
            )
        ).alias("stretch"),
    )
    linked_matches = (
        weak_matches.join(search_ranges, ["row", "scope", "stretch", "is_secret"])
        .filter((start <= F.col("to")) & (end >= F.col("from")))
        .select(matches.columns)
        .distinct()
    )

    span = F.struct(
        start,
        F.array_position(F.lit(rule_names), kind).alias("order"),
        end,
        kind,
        "linked",
    )
    spans = (
        matches.filter(~F.col("linked"))
        .unionByName(linked_matches)
        .groupBy("row")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(span)), lambda s: s.dropFields("order")
            ).alias("spans")
        )
    )
    return scanned.join(spans, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_credentials(
    docs: DataFrame, replacement: str = "[REDACTED]", max_distance: int = 200
) -> DataFrame:
    """Replace each span found by ``find_credentials`` with ``replacement``, merging overlapping spans.

    All rows and all other columns are preserved, regardless of column names. Null text stays null.
    """
    start, covered = F.col("start"), F.col("covered")
    preceding = (
        Window.partitionBy("doc_id", "text_hash")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_before = F.when(
        start >= covered, F.struct(covered.alias("start"), start.alias("end"))
    )
    findings = (
        find_credentials(docs, max_distance)
        .select("doc_id", "text_hash", F.inline("spans"))
        .select("doc_id", "text_hash", start.cast("int"), F.col("end").cast("int"))
        .distinct()
        .withColumn("covered", F.coalesce(F.max("end").over(preceding), F.lit(0)))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sort_array(F.collect_list(gap_before)).alias("gaps"),
            F.max("end").alias("covered"),
        )
        .checkpoint()
    )
    if (findings.agg(F.sum(F.size("gaps"))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        findings = F.broadcast(findings)

    # Spark's substring scans from the start of the string to find an offset. Reading each gap from only the chunks
    # that contain it keeps the cost linear in text length, even for long texts with many spans.
    def extract_gap_text(gap: Column) -> Column:
        chunk_indices = F.sequence(
            (gap["start"] / _CHUNK_SIZE).cast("int"),
            (gap["end"] / _CHUNK_SIZE).cast("int"),
        )
        chunk_text = F.array_join(
            F.transform(chunk_indices, lambda index: F.get("chunks", index)), ""
        )
        return F.substring(
            chunk_text, gap["start"] % _CHUNK_SIZE + 1, gap["end"] - gap["start"]
        )

    text = F.col("docs.text").cast("string")
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("findings.doc_id"))
    chunks = F.when(
        F.col("findings.gaps").isNotNull(),
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0),
    )
    last_gap = F.struct(
        F.col("findings.covered").alias("start"),
        (F.size("chunks") * _CHUNK_SIZE).alias("end"),
    )
    redacted = F.array_join(
        F.transform(F.array_append("gaps", last_gap), extract_gap_text), replacement
    )
    return (
        docs.alias("docs")
        .join(
            findings.alias("findings"),
            same_id & (F.xxhash64(text) == F.col("findings.text_hash")),
            "left",
        )
        .select(
            F.struct("docs.*").alias("row"),
            "findings.gaps",
            "findings.covered",
            chunks.alias("chunks"),
        )
        .select(
            F.col("row")
            .withField("text", F.coalesce(redacted, F.col("row.text").cast("string")))
            .alias("row")
        )
        .select("row.*")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document, with counts and a SHA-256 digest for the ``BASE_RULE_NAMES``."""
    findings = find_credentials(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(name: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == name))
            .cast("long")
            .alias(f"n_{name}")
        )

    return findings.select(
        "doc_id",
        *(count_matches(name) for name in BASE_RULE_NAMES),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"].isin(BASE_RULE_NAMES))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
