"""Detect licence texts and notices in documents using only built-in Spark operators.

A notice is usually a small part of a document, may span lines and paragraphs, and may be only part
of a sentence. Each text is therefore split into segments at every line and sentence boundary,
before the first bigram of any template and after its last bigram. Every sequence of consecutive
segments is a passage. A passage is lower-cased, stripped of punctuation and converted to a set of
word bigrams. It matches a template if their Dice coefficient, 2 |A & B| / (|A| + |B|), is at least
the threshold t. Their intersection then covers at least t / (2 - t) of either set. This minimum
overlap ratio gives three filters that prune nearly all comparisons without false negatives:

- Size. The ratio of the smaller set's size to the larger's must be at least the minimum overlap.
- Vocabulary. At least that fraction of a passage's bigrams must occur in some template.
- Anchors (prefix filtering). If a match can miss at most k of a template's bigrams, it must contain
  one of any k + 1. The longest bigrams are used as anchors, and text without an anchor is skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.algorithms import evaluate_once

# Zero-width match after a sentence or line ending, so splitting preserves every character.
_SENTENCE_BOUNDARY = r"(?<=[.!?]\s|\n)"

_WORD_CHARACTER = r"\p{L}\p{M}\p{N}"

# An SPDX tag may combine several licences with AND and OR. The pattern matches the tag with its
# first operand, then each subsequent operand that is followed by an operator.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERAND_PATTERN = rf"(?i)((?:{_SPDX_TAG}|\G(?!\A))[ \t(]*+[\w.+-]++(?: WITH [\w.+-]++)?\)*+) +(?:AND|OR) "

# Long texts are processed in chunks of this many words. The chunk size does not affect the matches.
_CHUNK_SIZE = 400

# Floating-point tolerance, so that a passage exactly on the threshold is not pruned.
_EPSILON = 1e-9

# Custom identifier for a notice that grants no rights, since SPDX does not define one.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Opening phrases and licence names used to generate the one-line notice templates.
_NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
_LICENCE_NAMES = {
    "AGPL-1.0": ["the Affero General Public License, version 1"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-1.0": ["the Apache License, Version 1.0"],
    "Apache-1.1": ["the Apache License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSD-4-Clause": ["the BSD 4-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": [
        "the GNU Lesser General Public License, version 2",
        "the GNU Library General Public License, version 2",
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT-0 License", "the MIT No Attribution License"],
    "MPL-1.0": ["the Mozilla Public License, version 1.0"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# The six Creative Commons licences, and the scope used in each version's name.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {
    "1.0": "Generic",
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_LICENCE_NAMES |= {
    f"CC-{code}-{version}": [
        f"CC {code} {version}",
        f"a Creative Commons {terms} {version} {scope} License".replace(
            "NoDerivatives", "NoDerivatives" if version == "4.0" else "NoDerivs"
        ),
    ]
    for code, terms in _CC_TERMS.items()
    for version, scope in _CC_VERSIONS.items()
}

# Licences detected only by SPDX tag. The first two would otherwise match the base BSD licences.
_SPDX_ONLY_LICENCES = ("BSD-2-Clause-Patent", "BSD-3-Clause-Clear", "Unlicense")

# The first paragraph of the standard GNU licence header.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

# The two conditions common to the BSD licences, the third condition, and the disclaimer.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

# The MIT licence's grant clause and remaining terms.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

# The Apache licence header's first paragraph and remaining terms.
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

# Grant paragraphs for ISC, MPL and the Unlicense.
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

# (licence identifier, template text) pairs. A licence may have several templates.
TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (licence, f"{opening} {name}.")
        for licence, names in _LICENCE_NAMES.items()
        for name in names
        for opening in _NOTICE_OPENINGS
    ),
    *(
        (licence, f"{_SPDX_TAG} {licence}")
        for licence in (*_LICENCE_NAMES, *_SPDX_ONLY_LICENCES)
    ),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", f"{_APACHE_GRANT}\n\n{_APACHE_TERMS}"),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS}\n{_BSD_THIRD_CONDITION}\n\n{_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_THIRD_CONDITION),
    ("GPL-1.0", _GNU_HEADER.format("General", "1")),
    ("GPL-2.0", _GNU_HEADER.format("General", "2")),
    ("GPL-3.0", _GNU_HEADER.format("General", "3")),
    ("ISC", _ISC_GRANT),
    ("LGPL-2.0", _GNU_HEADER.format("Lesser General", "2")),
    ("LGPL-2.0", _GNU_HEADER.format("Library General", "2")),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT}\n\n{_MIT_TERMS}"),
    ("MPL-2.0", _MPL_HEADER),
    ("Unlicense", _UNLICENSE_GRANT),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best match and a comma-separated list of its detected licences."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan_licences(documents).withColumn(
        "licences", F.array_join("licences", ",")
    )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per `doc_id` with the best `licence`, its `dice` score and all `licences`.

    Unmatched documents, including null or empty ones, get nulls and an empty list. Ties are broken
    by licence in ascending order. Rows with the same id, including null, are treated as one
    document, and other columns are dropped. Long texts are scanned in full, and empty input returns
    no rows.
    """
    template_index = _build_template_index(docs.sparkSession, templates, threshold)
    sort_key = F.when(F.col("dice").isNotNull(), F.struct(-F.col("dice"), "licence"))
    return (
        _find_best_spans(_filter_anchored_texts(docs, template_index), template_index)
        .select("source.doc_id", "licence", "dice")
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.min_by("licence", sort_key).alias("licence"),
            F.max("dice").alias("dice"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
    )


def find_licence_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each distinct matching `passage` per `doc_id`, with its best `licence` and `dice`.

    A fragment of one licence's notice often resembles another licence, so passages mostly covered
    by better matches are dropped. `templates` are (licence, text) pairs whose text has at least two
    words. A compound SPDX tag is reported as one tag per licence. Extracting the passages requires
    a second scan of the texts and a shuffle of those that contain an anchor.
    """
    template_index = _build_template_index(docs.sparkSession, templates, threshold)
    texts = _filter_anchored_texts(docs, template_index)
    spans = _find_best_spans(texts, template_index)
    # Matches barely overlap, so the collected list is never much larger than the text itself.
    matches_by_text = spans.groupBy("source").agg(
        F.collect_list(F.struct("start", "stop", "licence", "dice")).alias("matches")
    )
    raw_tokens = F.regexp_extract_all(
        "text", F.lit(f"[{_WORD_CHARACTER}]+[^{_WORD_CHARACTER}]*"), 0
    )

    def extract_passage(match: Column) -> Column:
        leading_tokens = F.transform(
            F.sequence(match.start, match.stop - 2), lambda pos: F.col("spelled")[pos]
        )
        last_token = F.regexp_substr(F.col("spelled")[match.stop - 1], F.lit(r"\S+"))
        passage = F.concat(F.array_join(leading_tokens, ""), last_token)
        return match.dropFields("start", "stop").withField("passage", passage)

    return (
        texts.join(matches_by_text, "source")
        .withColumn("spelled", evaluate_once(raw_tokens))
        .select("source.doc_id", F.inline(F.transform("matches", extract_passage)))
        .select("doc_id", "passage", "licence", "dice")
        .distinct()
    )


@dataclass
class _TemplateIndex:
    """Tokenised templates (`known`), their bigram lookup sets, and the bounds used for pruning."""

    known: DataFrame
    threshold: float
    least_share: float
    vocabulary: set[str] = field(default_factory=set)
    anchors: set[str] = field(default_factory=set)
    openings: set[str] = field(default_factory=set)
    closings: set[str] = field(default_factory=set)
    longest: int = 0


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> _TemplateIndex:
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "a scan needs a template, and a threshold above 0 and at most 1"
        )
    min_overlap_ratio = threshold / (2 - threshold) - _EPSILON
    # Pass the templates as a single literal so the executors do not need a Python worker.
    template_pairs = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(F.explode(template_pairs).alias("pair"))
        .select(
            F.col("pair")[0].alias("licence"),
            _tokenise(F.col("pair")[1]).alias("words"),
        )
        .filter(F.size("words") > 1)
        .select("licence", _bigrams(F.col("words")).alias("wording"))
        .withColumn("template", F.array_distinct("wording"))
        .withColumn("fewest", F.ceil(F.size("template") * min_overlap_ratio))
        .withColumn("most", F.floor(F.size("template") / min_overlap_ratio))
    )
    template_index = _TemplateIndex(
        templates_df.drop("wording"), threshold, min_overlap_ratio
    )
    for _, bigrams, distinct_bigrams, min_size, max_size in templates_df.collect():
        template_index.vocabulary.update(distinct_bigrams)
        template_index.anchors.update(sorted(distinct_bigrams, key=len)[min_size - 1 :])
        template_index.openings.add(bigrams[0])
        template_index.closings.add(bigrams[-1])
        template_index.longest = max(template_index.longest, max_size)
    return template_index


def _find_best_spans(texts: DataFrame, template_index: _TemplateIndex) -> DataFrame:
    """Return the best matches in each `source` text as `start` and `stop` word offsets.

    The templates are broadcast, and only the offsets of matching passages are shuffled.
    """
    passages = _candidate_passages(
        _candidate_chunks(texts, template_index), template_index
    )
    # Bucket sizes by power of two. Exploding each template to its few buckets allows an equi-join.
    size_buckets = F.sequence(F.floor(F.log2("fewest")), F.floor(F.log2("most")))
    bucketed_templates = template_index.known.withColumn(
        "size_class", F.explode(size_buckets)
    )
    intersection_size = F.size(F.array_intersect("bigrams", "template"))
    matches = (
        passages.withColumn("size_class", F.floor(F.log2(F.size("bigrams"))))
        .join(F.broadcast(bucketed_templates), "size_class")
        .filter(F.size("bigrams").between(F.col("fewest"), F.col("most")))
        .withColumn(
            "dice", 2 * intersection_size / (F.size("bigrams") + F.size("template"))
        )
        .filter(F.col("dice") >= template_index.threshold)
    )
    return _resolve_overlaps(matches)


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Keep the `matches` that score highest on at least half of the words they cover.

    Ties are broken by longest passage, then by licence in ascending order. Among matches of one
    licence that share a start or an end, only the best is considered, so that a notice does not
    absorb words from an adjacent one. A text's matches are never collected into a single group.
    """
    span_cols = ["source", "start", "stop", "licence"]
    length = F.col("stop") - F.col("start")
    sort_key = F.struct(-F.col("dice"), -length, "licence", "start")
    start_rank, stop_rank = (
        F.row_number().over(
            Window.partitionBy("source", "licence", boundary).orderBy(sort_key)
        )
        for boundary in ("start", "stop")
    )
    return (
        matches.groupBy(*span_cols)
        .agg(F.max("dice").alias("dice"))
        .withColumn("outdone", F.greatest(start_rank, stop_rank) > 1)
        .filter(~F.col("outdone"))
        .withColumn("word", F.explode(F.sequence("start", F.col("stop") - 1)))
        .groupBy("source", "word")
        .agg(F.min_by(F.struct(*span_cols, "dice"), sort_key).alias("closest"))
        .select("closest.*")
        .groupBy(*span_cols, "dice")
        .count()
        .filter(2 * F.col("count") >= length)
        .drop("count")
    )


def _filter_anchored_texts(
    docs: DataFrame, template_index: _TemplateIndex
) -> DataFrame:
    """Return each `text` that contains an anchor, along with its `bigrams`.

    Compound SPDX tags are expanded to one tag per licence. The `source` key distinguishes texts
    that share a `doc_id`.
    """
    text = F.col("text")
    expanded_text = F.when(
        text.contains(_SPDX_TAG),
        F.regexp_replace(text, _SPDX_OPERAND_PATTERN, f"$1\n{_SPDX_TAG} "),
    )
    text_key = F.struct("doc_id", F.xxhash64(text).alias("digest"))
    return (
        docs.select("doc_id", expanded_text.otherwise(text).alias("text"))
        .withColumn("words", evaluate_once(_tokenise(text)))
        .filter(F.size("words") > 1)
        .withColumn("bigrams", evaluate_once(_bigrams(F.col("words"))))
        .filter(
            F.exists(
                "bigrams", lambda bigram: _in_bigram_set(bigram, template_index.anchors)
            )
        )
        .select(text_key.alias("source"), "text", "bigrams")
    )


def _candidate_chunks(texts: DataFrame, template_index: _TemplateIndex) -> DataFrame:
    """Split `texts` into chunks and keep those where a passage containing an anchor could start.

    `starts` holds the word offsets of the segments that begin in the chunk. `steps` holds the
    chunk's bigrams, each with its position and the segment (`piece`) of its second word. It also
    includes a lookahead past the chunk: the first occurrences of more distinct bigrams than a match
    can contain, so repetitive text never truncates a passage. In prose the next chunk supplies
    enough; otherwise the lookahead range doubles until it does. Chunks do not carry the full text,
    so the cost is linear in text length.
    """
    bigrams = F.col("bigrams")
    sentence_ids = F.col("sentence_of")
    boundaries = F.col("cuts")
    nested_sentence_ids = F.transform(
        F.split("text", _SENTENCE_BOUNDARY),
        lambda sentence, i: F.array_repeat(i, F.size(_tokenise(sentence))),
    )

    def is_segment_start(pos: Column) -> Column:
        return (
            ~F.get(sentence_ids, pos).eqNullSafe(F.get(sentence_ids, pos - 1))
            | _in_bigram_set(F.get(bigrams, pos), template_index.openings)
            | _in_bigram_set(F.get(bigrams, pos - 2), template_index.closings)
        )

    def get_chunk_positions(offset: Column) -> Column:
        return F.sequence(offset, F.least(offset + _CHUNK_SIZE, F.size(bigrams)) - 1)

    def dedupe_by_bigram(positions: Column) -> Column:
        selected_bigrams = F.transform(positions, lambda pos: bigrams[pos])
        return _bind_once(
            selected_bigrams,
            lambda values: _first_occurrences(
                values, template_index.longest + 1, positions
            ),
        )

    def double_lookaheads(lookaheads: Column, exponent: Column) -> Column:
        def extend_lookahead(current: Column, i: Column) -> Column:
            following = F.get(lookaheads, i + F.pow(2, exponent).cast("int"))
            is_complete = (
                F.size(current) > template_index.longest
            ) | following.isNull()
            return F.when(is_complete, current).otherwise(
                _bind_once(F.concat(current, following), dedupe_by_bigram)
            )

        return F.transform(lookaheads, extend_lookahead)

    def build_chunk(offset: Column, i: Column) -> Column:
        def build_bigram_entry(pos: Column) -> Column:
            segment_id = F.col("piece_of")[pos + 1].alias("piece")
            return F.struct(
                bigrams[pos].alias("bigram"), pos.alias("place"), segment_id
            )

        starts = F.filter(
            get_chunk_positions(offset), lambda pos: F.col("piece_of")[pos] == pos
        )
        positions = F.concat(
            get_chunk_positions(offset), F.coalesce(F.get("outlooks", i + 1), F.array())
        )
        entries = F.transform(positions, build_bigram_entry)
        has_anchor = F.exists(
            positions, lambda pos: _in_bigram_set(bigrams[pos], template_index.anchors)
        )
        chunk = F.struct(
            offset.alias("offset"), starts.alias("starts"), entries.alias("steps")
        )
        return F.when(has_anchor, chunk)

    # A segment's id is the position of its first word. The last boundary is the end of the text.
    nested_segment_ids = F.transform(
        F.slice(boundaries, 2, F.size(boundaries)),
        lambda end, i: F.array_repeat(boundaries[i], end - boundaries[i]),
    )
    offsets = F.sequence(F.lit(0), F.size(bigrams) - 1, F.lit(_CHUNK_SIZE))
    initial_lookaheads = F.transform(
        F.transform(offsets, get_chunk_positions), dedupe_by_bigram
    )
    lookaheads = F.reduce(
        F.sequence(F.lit(0), F.log2(F.size(offsets)).cast("int")),
        initial_lookaheads,
        double_lookaheads,
    )
    return (
        texts.withColumn("sentence_of", evaluate_once(F.flatten(nested_sentence_ids)))
        .withColumn("places", F.sequence(F.lit(0), F.size(sentence_ids)))
        .withColumn("cuts", evaluate_once(F.filter("places", is_segment_start)))
        .withColumn("piece_of", evaluate_once(F.flatten(nested_segment_ids)))
        .withColumn("outlooks", evaluate_once(lookaheads))
        .select("source", F.inline(F.array_compact(F.transform(offsets, build_chunk))))
    )


def _candidate_passages(chunks: DataFrame, template_index: _TemplateIndex) -> DataFrame:
    """Return the passages that satisfy the size and vocabulary bounds.

    Each row has the passage's distinct `bigrams` and its `start` and `stop` word offsets. Ordered
    by first occurrence, a passage's bigrams are a prefix of all the bigrams from its start onward.
    A segment that adds no new bigram does not produce a new passage.
    """
    relative_start = F.col("start") - F.col("offset")
    first_entries = F.col("firsts")
    size = F.col("size")
    remaining_bigrams = F.slice("steps.bigram", relative_start + 1, F.size("steps"))
    distinct_bigrams = F.slice(
        F.array_distinct("onward"), 1, template_index.longest + 1
    )
    in_vocab_count = F.size(
        F.filter(
            "bigrams", lambda bigram: _in_bigram_set(bigram, template_index.vocabulary)
        )
    )
    max_size = F.least(
        F.floor(in_vocab_count / template_index.least_share),
        F.lit(template_index.longest),
    ).cast("int")
    # Take one bigram beyond the maximum size to check whether the previous one ends its segment.
    first_entries_expr = F.transform(
        F.slice("bigrams", 1, F.col("most") + 1),
        lambda bigram: F.col("steps")[
            relative_start + F.array_position("onward", bigram) - 1
        ],
    )
    passage_sizes = F.filter(
        F.sequence(F.lit(1), F.least("most", F.size(first_entries))),
        lambda n: ~first_entries[n - 1].piece.eqNullSafe(F.get(first_entries, n).piece),
    )
    return (
        chunks.withColumn("start", F.explode("starts"))
        .withColumn("onward", remaining_bigrams)
        .withColumn("bigrams", evaluate_once(distinct_bigrams))
        .withColumn("most", evaluate_once(max_size))
        .filter(F.col("most") > 0)
        .withColumn("firsts", evaluate_once(first_entries_expr))
        .withColumn("size", F.explode(passage_sizes))
        .withColumn("bigrams", evaluate_once(F.slice("firsts.bigram", 1, size)))
        .filter(in_vocab_count >= size * template_index.least_share)
        .select(
            "source",
            "start",
            (first_entries[size - 1].place + 2).alias("stop"),
            "bigrams",
        )
    )


def _first_occurrences(values: Column, limit: int, positions: Column) -> Column:
    """Return the `positions` at which the first `limit` distinct `values` first occur."""
    distinct_values = F.slice(F.array_distinct(values), 1, limit)
    return F.transform(
        distinct_values, lambda value: positions[F.array_position(values, value) - 1]
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _in_bigram_set(bigram: Column, bigrams: Collection[str]) -> Column:
    return bigram.isin(sorted(bigrams))


def _tokenise(text: Column) -> Column:
    """Split `text` into lower-case alphanumeric tokens, normalising "licence" to "license"."""
    normalised_text = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalised_text, F.lit(f"[{_WORD_CHARACTER}]+"), 0)


def _bigrams(words: Column) -> Column:
    """Return the bigrams of `words` in order, including duplicates."""
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.concat_ws(" ", words[i], word),
    )
