"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Values that match a standard format and pass validation are always reported as *base* spans. Looser
patterns generate many more overlapping candidates, such as `name [at] host [dot] org`, IPv6
addresses, 15-digit cards and national phone numbers. Gradient-boosted trees score each candidate on
format and context. Per-kind thresholds, calibrated on held-out annotations, decide which are added.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.llm.common import bounded_sample, prepare_workers
from lapledger.storage import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# Standard formats. To keep matching linear-time, the email pattern consumes a local part even if
# no domain follows, and the IP pattern never starts inside a number.
_STANDARD_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_STANDARD_NUMBERS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose patterns for candidate generation.
_DOT = r"(?:\.| ?[\[(](?:dot|\.)[\])] ?| dot )"
_AT_DOMAIN = re.compile(
    rf"(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]+(?:{_DOT}[\w-]+)+", re.IGNORECASE
)
_LOCAL_PART = re.compile(r"[\w.%+-]+\Z")
_IPV6 = re.compile(
    r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?!\w)", re.IGNORECASE
)
_FIRST_GROUP = re.compile(r"[+(]?([0-9]+)")
_NEXT_GROUP = re.compile(r"[ ().\[\]/-]{1,3}([0-9]+)")
_MOST_GROUPS = 6
_CONTEXT_CHARS = 30

# Context keywords for each PII kind, followed by keywords that indicate non-PII numbers.
_CUES = {
    "email": r"mail|contact|write|reach|correo|courriel",
    "ip": r"\bip|host|server|client|address|connect",
    "card": r"card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobile|fax|\bcell|handy|m[oó]vil",
}
_OTHER_CUES = r"order|invoice|isbn|version|serial|tracking|total|\b(ref|id|date)\b"

# Common top-level domains and the issuer prefixes of the major card networks.
_COMMON_DOMAINS = r"\W(com|org|net|edu|gov|io|de|fr|es|uk)\z"
_CARD_ISSUERS = r"\A(3[0-8]|4|5[1-5]|2[2-7]|6[0245])"

_MATCH_SCHEMA = (
    "kind string, start bigint, end bigint, standard boolean,"
    " value string, before string, after string"
)
_MATCHES_AT_ONCE = 10_000


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, base span digest and serialised spans.

    Spans are formatted as `kind:start:end` and sorted by kind in `KINDS` order, then by start.
    Each row gets the spans of its own text, even if its id is null or duplicated.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_pii_model(synthetic_annotations(spark))

    span = F.struct(
        F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("kind_order"),
        "start",
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )
    span_summary_df = (
        find_personal_data(documents, model)
        .groupBy(F.struct("doc_id", "text_hash").alias("document"))
        .agg(
            *(F.count_if(F.col("base") & (F.col("kind") == k)).alias(k) for k in KINDS),
            F.sort_array(F.collect_list(F.when(F.col("base"), span)))["label"].alias(
                "base_spans"
            ),
            F.sort_array(F.collect_list(span))["label"].alias("spans"),
        )
    )
    # Wrapping the join key in a struct makes the join null-safe.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )
    report_df = documents.select(join_key).join(span_summary_df, "document", "left")
    return report_df.select(
        "document.doc_id",
        *(F.zeroifnull(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.concat_ws(",", "base_spans"), 256).alias("base_sha256"),
        F.concat_ws(",", "spans").alias("spans"),
    )


@dataclass(frozen=True)
class PiiModel:
    """A gradient-boosted classifier with probability calibration and per-kind thresholds."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel
    thresholds: dict[str, float]


def fit_pii_model(
    annotated_df: DataFrame,
    min_precision: float = 0.98,
    sample_rows: int = 30_000,
    seed: int = 0,
) -> PiiModel:
    """Fit a PII model on `text` and ground-truth `spans`, each with a `kind`, `start` and `end`.

    About 30% of texts are held out, and the classifier is trained on at most `sample_rows`
    candidates from the rest. All held-out candidates are used to calibrate probabilities and to
    choose the lowest threshold per kind that maintains `min_precision`, with a floor of 0.5.

    Null `spans` are treated as empty. A kind with no held-out candidates yields only base spans.
    """
    ensure_checkpoint_dir(annotated_df.sparkSession)
    texts_df = annotated_df.select(
        "text", "spans", (F.pmod(F.hash("text"), 10) < 3).alias("held_out")
    )
    is_annotated = F.exists(
        "spans",
        lambda s: (s.kind == F.col("kind"))
        & (s.start == F.col("start"))
        & (s.end == F.col("end")),
    )
    examples_df = (
        candidate_spans(texts_df)
        .filter(~F.col("base"))
        .withColumn("label", F.when(is_annotated, 1.0).otherwise(0.0))
        .select("kind", "value", "before", "held_out", "features", "label")
        .checkpoint()
    )
    train_df = examples_df.filter(~F.col("held_out"))
    held_out_df = examples_df.filter(F.col("held_out"))
    if train_df.isEmpty() or held_out_df.isEmpty():
        raise ValueError("the annotated texts hold too few candidates to learn from")

    sample_df = bounded_sample(train_df, sample_rows, "kind", "value", "before")
    classifier = GBTClassifier(maxIter=15, maxDepth=7, stepSize=0.4, seed=seed).fit(
        sample_df
    )
    scored_df = classifier.transform(held_out_df)
    calibration = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="chance"
    ).fit(scored_df)

    # Probabilities are binned, so each window partition has at most 1,001 rows.
    cumulative_window = Window.partitionBy("kind").orderBy(F.desc("level"))
    precision = F.sum("right").over(cumulative_window) / F.sum("taken").over(
        cumulative_window
    )
    thresholds_df = (
        calibration.transform(scored_df)
        .groupBy("kind", (F.ceil(F.col("chance") * 1000) / 1000).alias("level"))
        .agg(F.sum("label").alias("right"), F.count("*").alias("taken"))
        .withColumn("too_low", F.when(precision < min_precision, F.col("level")))
        .groupBy("kind")
        .agg(F.greatest(F.max("too_low"), F.lit(0.5)))
    )
    return PiiModel(
        classifier,
        calibration,
        dict.fromkeys(KINDS, 1.0) | dict(thresholds_df.collect()),
    )


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return one row per PII span: `kind`, `start`, `end`, `base` flag and probability (`chance`).

    Offsets are in code points and `end` is exclusive. Model-predicted spans contained in another
    span are dropped. Null text, empty text and empty input yield no spans. Long texts are not
    truncated.

    Documents are keyed by `doc_id` and `text_hash`, so rows with the same key share their spans.
    Other columns are dropped. Only accepted spans are shuffled.
    """
    texts_df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    scored_df = model.calibration.transform(
        model.trees.transform(candidate_spans(texts_df))
    )
    kinds, thresholds = zip(*model.thresholds.items())
    threshold = F.map_from_arrays(F.lit(list(kinds)), F.lit(list(thresholds)))[
        F.col("kind")
    ]

    preceding_window = (
        Window.partitionBy("doc_id", "text_hash")
        .orderBy("start", F.desc("end"), F.desc("base"), F.desc("chance"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        scored_df.withColumn(
            "chance", F.when(F.col("base"), 1.0).otherwise(F.col("chance"))
        )
        .filter(F.col("base") | (F.col("chance") > threshold))
        .groupBy("doc_id", "text_hash", "kind", "start", "end")
        .agg(F.bool_or("base").alias("base"), F.max("chance").alias("chance"))
        .withColumn("covered_to", F.zeroifnull(F.max("end").over(preceding_window)))
        .filter(F.col("base") | (F.col("end") > F.col("covered_to")))
        .drop("covered_to")
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a tag such as `[EMAIL]`.

    Adjacent or overlapping spans are merged into one tag. Null text stays null, and long texts are
    not truncated. Duplicate rows and rows with null or duplicate ids are preserved, and each is
    redacted based on its own text. Other columns pass through regardless of their names, and empty
    input returns no rows.
    """

    @F.udf("string", useArrow=True)
    def redact_spans(text, spans):
        if text is None:
            return None
        parts, cursor = [], 0
        for span in spans:
            if span["start"] > cursor or not parts:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    # Wrapping the join key in a struct makes the join null-safe.
    spans_df = (
        find_personal_data(docs, model)
        .groupBy(F.struct("doc_id", "text_hash").alias("document"))
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(
                "spans"
            )
        )
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    text_to_redact = F.when(F.col("spans").isNotNull(), F.make_valid_utf8("row.text"))
    redacted_text = F.coalesce(redact_spans(text_to_redact, "spans"), "row.text")
    return (
        docs.select(F.struct("*").alias("row"), join_key.alias("document"))
        .join(spans_df, "document", "left")
        .select(F.col("row").withField("text", redacted_text).alias("row"))
        .select("row.*")
    )


def candidate_spans(texts_df: DataFrame) -> DataFrame:
    """Extract base spans and loose candidates from each `text` and compute their `features`.

    Other input columns are copied to each span. The `base` flag marks the base spans.
    """
    prepare_workers(texts_df.sparkSession)
    schema = StructType(
        [*texts_df.drop("text").schema, *StructType.fromDDL(_MATCH_SCHEMA)]
    )

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = (
                (
                    row_index,
                    kind,
                    start,
                    end,
                    is_standard,
                    *_span_context(text, start, end),
                )
                for row_index, text in enumerate(cell.as_py() for cell in batch["text"])
                for kind, start, end, is_standard in _find_matches(text)
            )
            while chunk := list(islice(matches, _MATCHES_AT_ONCE)):
                row_indices, *match_columns = map(pa.array, zip(*chunk))
                passthrough_columns = (
                    batch.drop_columns("text").take(row_indices).columns
                )
                yield pa.record_batch(passthrough_columns + match_columns, schema.names)

    matches_df = (
        texts_df.filter(F.col("text").isNotNull())
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(extract_matches, schema)
        .withColumn("groups", F.regexp_extract_all("value", F.lit("[0-9]+"), 0))
        .withColumn("digits", F.array_join("groups", ""))
    )
    kind = F.col("kind")
    value = F.col("value")
    num_digits = F.length("digits")

    # Luhn checksum: double every second digit from the right and sum the digits of the products.
    reversed_digits = F.regexp_extract_all(F.reverse("digits"), F.lit("."), 0).cast(
        "array<int>"
    )
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (i % 2 + 1))
    luhn_sum = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )
    passes_luhn = luhn_sum % 10 == 0
    has_valid_octets = F.forall("groups", lambda group: group.cast("double") <= 255)
    is_valid = (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", num_digits.between(16, 19) & passes_luhn)
        .when(kind == "phone", num_digits.between(8, 15))
        .otherwise(True)
    )

    def score_adjacency(context: Column) -> Column:
        """Score from 0 to 3 how strongly `context` suggests the span is part of a longer token.

        `context` must start at the span boundary, so reverse the preceding text before passing it.
        """
        return (
            F.when(context.rlike(r"\A[\p{L}\p{N}]"), 3)
            .when(context.rlike(r"\A[().\[\]/-][ ().\[\]/-]{0,2}[0-9]"), 2)
            .when(context.rlike(r"\A [ ().\[\]/-]{0,2}[0-9]"), 1)
            .otherwise(0)
        )

    group_lengths = F.transform("groups", lambda group: F.length(group))
    cue_pattern = F.map_from_arrays(F.lit(list(_CUES)), F.lit(list(_CUES.values())))[
        kind
    ]
    format_features = [
        *(kind == name for name in KINDS),
        *(
            F.regexp_count(value, F.lit(re.escape(sep)))
            for sep in (*" -.()[/:@", "dot")
        ),
        num_digits,
        F.size("groups"),
        F.try_element_at(group_lengths, F.lit(1)),
        F.try_element_at(group_lengths, F.lit(-1)),
        F.array_min(group_lengths),
        F.array_max(group_lengths),
        value.startswith("+"),
        F.col("digits").startswith("0"),
        passes_luhn,
        has_valid_octets,
        F.col("digits").rlike(_CARD_ISSUERS),
        value.rlike(r"(?<![0-9])(19|20)[0-9]{2}(?![0-9])"),
        value.contains("::"),
        value.rlike(r"\W\p{L}+\z"),
        value.rlike(_COMMON_DOMAINS),
    ]
    context_features = [
        score_adjacency(F.reverse("before")),
        score_adjacency(F.col("after")),
        F.regexp_like("before", cue_pattern),
        F.regexp_like("after", cue_pattern),
        F.col("before").rlike(_OTHER_CUES),
    ]
    features = F.array(
        *(
            F.zeroifnull(feature.cast("double"))
            for feature in format_features + context_features
        )
    )
    return (
        matches_df.filter(~F.col("standard") | is_valid)
        .withColumnRenamed("standard", "base")
        .withColumn("features", array_to_vector(features))
    )


def _find_matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield each match's kind, start, end and whether it came from a standard-format pattern.

    Cheap pre-checks let most texts skip most of the regex searches.
    """
    if "@" in text:
        yield from (
            ("email", *m.span(), True) for m in _STANDARD_EMAIL.finditer(text) if m[1]
        )
    if re.search(r"\.[\w\])]", text) or "dot" in text.lower():
        for domain in _AT_DOMAIN.finditer(text):
            if local_part := _LOCAL_PART.search(
                text, max(domain.start() - 64, 0), domain.start()
            ):
                yield "email", local_part.start(), domain.end(), False
    if ":" in text:
        yield from (("ip", *match.span(), False) for match in _IPV6.finditer(text))
    if not any(digit in text for digit in string.digits):
        return
    for kind, pattern in _STANDARD_NUMBERS.items():
        yield from ((kind, *match.span(), True) for match in pattern.finditer(text))
    # Emit each short run of digit groups as a candidate for every kind its digit count allows.
    for group in _FIRST_GROUP.finditer(text):
        start, num_digits = group.start(), 0
        for num_groups in range(1, _MOST_GROUPS + 1):
            num_digits += len(group[1])
            if 7 <= num_digits <= 15:
                yield "phone", start, group.end(), False
            if 13 <= num_digits <= 19:
                yield "card", start, group.end(), False
            if (
                num_groups == 4
                and num_digits <= 12
                and text.count(".", start, group.end()) == 3
            ):
                yield "ip", start, group.end(), False
            if not (group := _NEXT_GROUP.match(text, group.end())):
                break


def _span_context(text: str, start: int, end: int) -> list[str]:
    bounds = [
        (start, end),
        (max(start - _CONTEXT_CHARS, 0), start),
        (end, end + _CONTEXT_CHARS),
    ]
    return [text[a:b].lower() for a, b in bounds]


# Templates for synthetic values by kind, with hard negatives under None. Placeholders: # is a
# digit, % a digit from 2 to 9, & a hex digit, ~ a word and ! a Luhn check digit. Hosts and
# addresses are either random or taken from the ranges reserved for documentation.
_FORMATS = {
    "email": "~@~.example.com|~.~#@example.org|~é~@example.de|~ñ~.##@~.example|~@~ü~.example.net"
    "|~ [at] ~ [dot] com|~(at)~(dot)org|~ at ~ dot net|~.~ AT ~ DOT edu|~[at]example.fr"
    "|~ @ example.com|~ (at) ~.example",
    "ip": "192.0.2.1##|1##.%#.1##.#|%#[.]1##[.]#[.]%#|198.51.100[.]%#|2001:db8::&&&&"
    "|2001:db8:&&&&:&&:&&&&:&&&:&:&&&&|fe80::&&&&:&&&&:&&&&:&&&&",
    "card": "4##############!|4### #### #### ###!|52##-####-####-###!|37## ###### ####!"
    "|34############!|4###########!|36## ###### ###!|6011.####.####.###!|55#############!",
    "phone": "(%##) %##-####|%##-%##-####|%##.%##.####|1-%##-%##-####|+1 (%##) %##-####"
    "|+%# %# #### ####|+%#%#########|0%# #### ####|0% ## ## ## ##|0%##/#######|0%### ######"
    "|00%# %## #######|+%#/%##/######",
    None: "20##-0%-1#|1#/0%/19##|2#.0%.20##|19##-20##|20## 20## 20##|1#:2#:3#|% ### ###|%#.###.###"
    "|%##.###.###.###|%#####.##|#.#######|978-#-###-#####-#|%####-####|#.#.##|#.#.####.###"
    "|%# %# %# %# %#|%## %## %## %##|%###############|4###############|%### #### #### ####"
    "|1#########|1############|%#######|&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&|&&:&&:&&:&&:&&:&&"
    "|&&&&&&&&&&a#########f&&&&&&&&&&|~=&&&&b0#########|~ at ~.~|~ at ~.##|~ at ~ dot ~"
    "|~@#.#.#|~@2x.png|~ @ #.##|~ at www.example.com|%#############|%##############"
    "|&&e0###########d&&&&&&&|~=0##############c&&|&&&&&f4############|~=4##############a&&&",
}

# Number formats that count as PII only given the preceding keyword, and those keywords by kind.
_AMBIGUOUS = "%#########|%##-####|%## ### ###|%### ####|0%########"
_LEAD_INS = {
    "email": ["Email:", "write to", "contact"],
    "ip": ["IP", "from host", "client address"],
    "card": ["card", "Visa", "credit card no."],
    "phone": ["Tel.", "call", "phone:", "mobile", "fax"],
    None: [
        "order",
        "invoice no.",
        "ISBN",
        "version",
        "serial",
        "tracking",
        "total",
        "ref",
        "id",
    ],
}
_SYMBOLS = {"#": string.digits, "%": string.digits[2:], "&": string.hexdigits[:16]}


def synthetic_annotations(
    spark: SparkSession, rows: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate the default training set: synthetic PII and hard negatives within filler text.

    Real PII cannot be shipped with a library. Supplement these rows with annotated texts from your
    own corpus as soon as they are available.
    """
    rng = random.Random(seed)

    def fill_placeholder(match: re.Match[str]) -> str:
        if match[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(_SYMBOLS[match[0]])

    def render_template(template: str) -> str:
        value = re.sub("[#%&~]", fill_placeholder, template)
        reversed_digits = enumerate(reversed(re.sub(r"\D", "", value)))
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in reversed_digits
        )
        return value.replace("!", str(-luhn_sum % 10))

    records = []
    for _ in range(rows):
        text, spans = "", []
        for _ in range(rng.choice([1, 1, 2])):
            kind = rng.choice([*_FORMATS, "phone", None, None, None])
            is_ambiguous = kind in ("phone", None) and rng.random() < 0.2
            text += render_template("~ " * rng.choice([0, 2, 6, 6]))
            if (is_ambiguous and kind) or rng.random() < 0.3:
                text += f"{rng.choice(_LEAD_INS[kind])} "
            value = render_template(
                rng.choice((_AMBIGUOUS if is_ambiguous else _FORMATS[kind]).split("|"))
            )
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
            text += value + rng.choice([" ", " ", " ", ". ", ", ", "\n", "! ", " | "])
        records.append(
            {"text": text + render_template("~ " * rng.randint(0, 4)), "spans": spans}
        )
    return spark.createDataFrame(pa.Table.from_pylist(records))
