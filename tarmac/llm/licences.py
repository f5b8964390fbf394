"""Finds known licence texts in documents by the digest of their canonical form."""

from __future__ import annotations

import re
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING \
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. \
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, \
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE \
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def licence_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of every file of ``licence_texts``: full licences, and the notices that
    files carry. BSD licences count their clauses or not, and name a copyright holder or owner."""
    found = []
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        name, text = path.stem.removesuffix(".notice"), path.read_text("utf-8")
        texts = [text]
        if name.startswith("BSD-"):
            texts += [re.sub(r"(?m)^\d\. ", "", t) for t in texts]
            texts += [t.replace("COPYRIGHT\nHOLDER", "COPYRIGHT\nOWNER") for t in texts]
        found += [(name, t) for t in texts]
    return found


# Public licence texts and the notices by which documents state a licence, each with its identifier.
# Callers can search for more: ``licence_scan(docs, KNOWN_LICENCES + (("My-1.0", "..."),))``.
KNOWN_LICENCES: tuple[tuple[str, str], ...] = (
    *licence_texts(),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and \
associated documentation files (the "Software"), to deal in the Software without restriction, including without \
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the \
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: \
The above copyright notice and this permission notice shall be included in all copies or substantial portions of \
the Software. """ + AS_IS),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee \
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. \
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING \
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, \
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, \
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE \
OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU GPL v3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

# Spellings that mean the same in licence texts, in lower case.
SPELLINGS: dict[str, str] = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "noninfringement": "non infringement", "merchantibility": "merchantability", "organisation": "organization",
    "favour": "favor", "acknowledgement": "acknowledgment", "v2": "version 2", "v3": "version 3",
}


HEAD = 24
"""Characters of a known text by which the places where it may begin are found."""

# A line that states a copyright: a year, a sign or a name follows. Licence texts also have wrapped lines
# that merely begin with the word.
STATEMENT = r"(?m)^[^\p{L}\n]*(?:(?i:copyright|\(c\))[^\n]*\b(?:19|20)\d\d\b|©|(?i:\(c\)\s*copyright)|" \
    r"(?i:copyright)[\x20\t:]*(?:(?i:\(c\)|by\b)|[©<\[{]|(?!Licen|Notice|Holder|Owner)\p{Lu}\p{Ll}))[^\n]*"


def canonical_lines(text: Column) -> Column:
    """``canonical`` with the line ends left in place."""
    lines = F.lower(F.regexp_replace(text, STATEMENT, ""))
    words = F.replace(F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"), F.lit(" \n "))
    return reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
                  SPELLINGS.items(), F.concat(F.lit(" "), words, F.lit(" ")))


def canonical(text: Column) -> Column:
    """Lower case, without lines that state a copyright, with words parted by one space.

    Punctuation counts as space, and each spelling of ``SPELLINGS`` becomes its equivalent."""
    return F.btrim(F.regexp_replace(canonical_lines(text), r"\s+", " "))


def known_digests(spark: SparkSession, known: tuple[tuple[str, str], ...] = KNOWN_LICENCES) -> DataFrame:
    """``digest, licence, head, size`` for each distinct canonical text of ``known``."""
    texts = spark.createDataFrame(list(known), "licence string, text string") \
        .select("licence", canonical(F.col("text")).alias("text")).where("text != ''")
    return texts.groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.min("licence").alias("licence"), F.min(F.substring("text", 1, HEAD)).alias("head"),
        F.min(F.length("text")).alias("size"))


def licence_passages(docs: DataFrame, digests: DataFrame, heads: list[str], longest: int) -> DataFrame:
    """Known texts that run over several lines of ``docs``, however these are wrapped and spaced."""
    lines = F.filter(F.transform(F.split(canonical_lines(F.col("text")), "\n"), lambda t, i: F.struct(
        F.btrim(t).alias("words"), i.alias("position"))), lambda line: line["words"] != "")
    begins = lambda line, i: F.array_contains(
        F.array(*map(F.lit, sorted({h.split(" ")[0] for h in heads}))), F.substring_index(line["words"], " ", 1)) & \
        F.exists(F.array(*map(F.lit, heads)), lambda head: F.startswith(
            F.array_join(F.slice(F.col("lines.words"), i + 1, HEAD), " "), head))
    places = F.filter(F.transform("lines", lambda line, i: F.when(begins(line, i), i)), lambda i: i.isNotNull())
    lengths = F.array(*map(F.lit, sorted({len(h) for h in heads})))
    runs = docs.select("doc_id", lines.alias("lines")).select("doc_id", "lines", F.explode(places).alias("i")).select(
        "doc_id", F.col("lines")[F.col("i")]["position"].alias("position"),
        F.array_join(F.slice("lines.words", F.col("i") + 1, F.lit(longest)), "\n").alias("run"))
    plain = F.translate("run", "\n", " ")
    own = F.substring("run", F.lit(1), F.col("size"))
    begun = runs.withColumn("head", F.explode(F.array_distinct(F.transform(lengths, lambda n: F.substring(plain, F.lit(1), n)))))
    return begun.join(digests, "head") \
        .where(F.substring("run", F.col("size") + 1, F.lit(1)).isin("", "\n") & F.contains(own, F.lit("\n"))) \
        .where(F.sha2(F.translate(own, "\n", " "), 256) == F.col("digest")) \
        .select("doc_id", "licence", F.lit("lines").alias("part"), "position")


def licence_scan(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN_LICENCES) -> DataFrame:
    """``doc_id, licence, part, position`` for every known licence text in ``docs`` (``doc_id, text``).

    Three kinds of ``part`` are compared, each as an entire text: the ``document``, its paragraphs
    (cut at blank lines) and its lines; ``position`` counts from 0. No digest is made of a part whose words
    alone are more than twice as long as the longest known text, unless it holds a copyright line, which
    would be left out. A fourth kind, ``lines``, is a run of whole
    lines anywhere in the document, with its first line as ``position``.

    Null and empty texts match nothing. A text that is several kinds of part is reported as each.
    Repeated rows each give their matches; other columns are ignored."""
    digests = known_digests(docs.sparkSession, known)
    found = digests.select("head", "size").collect()
    if not found:
        return docs.select("doc_id", F.lit("").alias("licence"), F.lit("").alias("part"), F.lit(0).alias("position")).limit(0)
    heads, most = sorted({r["head"] for r in found}), 2 * max(len(text) for _, text in known)
    firsts = {h.split(" ")[0] for h in heads}
    firsts |= {other for other, word in SPELLINGS.items() if word.split(" ")[0] in firsts}
    begins = rf"(?m)^[^\p{{L}}\p{{N}}\n]*+(?:{'|'.join(sorted(firsts))})(?![\p{{L}}\p{{N}}])"
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.lower("text").rlike(begins))
    text = F.col("text")
    part = lambda kind, texts: F.transform(texts, lambda t, i: F.struct(
        F.lit(kind).alias("part"), i.alias("position"), t.alias("content")))
    paragraphs = F.split(text, r"\n[\x20\x09-\x0D]*\n")
    parts = F.concat(
        part("document", F.array(text)),
        F.when(F.size(paragraphs) > 1, part("paragraph", paragraphs)).otherwise(F.array()),
        F.when(F.contains(text, F.lit("\n")), part("line", F.split(text, "\n"))).otherwise(F.array()))
    words = lambda p: F.regexp_replace(p["content"], r"[^\p{L}\p{N}]++", " ")
    short = lambda p: (F.length(p["content"]) <= most) | p["content"].rlike(r"(?i)copyright|\(c\)|©") | (F.length(words(p)) <= most)
    matches = docs.select("doc_id", F.explode(F.filter(parts, short)).alias("p")).select("doc_id", "p.*") \
        .withColumn("digest", F.sha2(canonical(F.col("content")), 256)).join(digests, "digest")
    return matches.select("doc_id", "licence", "part", "position") \
        .unionByName(licence_passages(docs, digests, heads, max(r["size"] for r in found)))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every known licence text found in ``documents``."""
    return licence_scan(read_table(spark, root, "documents"))
