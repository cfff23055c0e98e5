"""XML readers that return the same shapes as the parsed tables the jobs consume.

One large file is read by many tasks.  Files are cut at record ends rather than lines, and
each record is parsed on its own with a declared schema: attributes as ``_name`` fields,
repeated children as arrays.  Files are UTF-8; records of one name don't nest.

* ``read_citations``: bibliographic records -> ``pmid, authors, language, descriptors, keywords``
  (languages of a record are concatenated, as the ``citations`` table stores them).
* ``read_map_elements``: map ``node``, ``way`` and ``relation`` elements -> the ``map_elements`` shape.
* ``read_postings``: job-search ``result`` records -> the ``postings`` shape.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


_TEXT_WITH_ATTRS = _fields(("_VALUE", _S))

CITATION_XML_SCHEMA = _fields(
    ("PMID", _TEXT_WITH_ATTRS),
    ("Article", _fields(
        ("AuthorList", _fields(("Author", T.ArrayType(_fields(("LastName", _S), ("ForeName", _S)))))),
        ("Language", T.ArrayType(_S)),
    )),
    ("MeshHeadingList", _fields(("MeshHeading", T.ArrayType(_fields(("DescriptorName", _TEXT_WITH_ATTRS)))))),
    ("KeywordList", T.ArrayType(_fields(("Keyword", T.ArrayType(_TEXT_WITH_ATTRS))))),
)

MAP_XML_SCHEMA = _fields(
    ("_id", _L), ("_visible", _S), ("_version", _I), ("_changeset", _L), ("_timestamp", _S), ("_user", _S), ("_uid", _L),
    ("_lat", _D), ("_lon", _D), ("tag", T.ArrayType(_fields(("_k", _S), ("_v", _S)))), ("nd", T.ArrayType(_fields(("_ref", _L)))))
MAP_ELEMENTS = ("node", "way", "relation")

POSTING_XML_SCHEMA = _fields(
    ("jobkey", _S), ("jobtitle", _S), ("company", _S), ("city", _S), ("state", _S), ("date", _S), ("snippet", _S),
    ("url", _S), ("latitude", _D), ("longitude", _D), ("formattedRelativeTime", _S))


SCANNED_CHARACTERS = 1 << 20


def parsed(xml: Column, schema: T.StructType, **options: str) -> Column:
    """A record's XML text as a struct."""
    return F.from_xml(xml, schema, {"mode": "PERMISSIVE", **options})


def read_records(spark: SparkSession, path: str | list[str], tag: str, schema: T.StructType) -> DataFrame:
    """Records that all have an end tag: the file is cut there, so each piece holds one record."""
    pieces = spark.read.text(path, lineSep=f"</{tag}>")
    record = F.regexp_extract("value", rf"(?s)<{tag}[\s>].*", 0)
    return pieces.where(record != "").select(parsed(F.concat(record, F.lit(f"</{tag}>")), schema).alias("r")).select("r.*")


def complete_element(tags: Sequence[str]) -> re.Pattern:
    """Matches comments, and elements of these names with their name as group 1."""
    quoted = """[^>"'/]*(?:(?:"[^"]*"|'[^']*'|/(?!>))[^>"'/]*)*"""
    return re.compile(rf"<!--(?:.*?-->|.*)|<({'|'.join(tags)})(?=[\s/>]){quoted}(?:/>|>.*?</\1\s*>)", re.DOTALL)


class BlockScanner:
    """Finds the complete elements of one block of a file, and keeps what its first and last element miss."""

    def __init__(self, pattern: re.Pattern):
        self.pattern, self.head, self.rest, self.held, self.size = pattern, None, "", [], 0

    def add(self, text: str) -> list[tuple[str, str]]:
        self.held.append(text)
        self.size += len(text)
        # An element longer than what is held so far is looked for again only once the text has doubled.
        return self.scan() if self.size >= SCANNED_CHARACTERS + len(self.rest) else []

    def scan(self) -> list[tuple[str, str]]:
        text = self.rest + "".join(self.held)
        # Where a comment ends that began in an earlier block, elements before its end don't count here.
        inside = text.find("-->") + 1 if self.head is None else 0
        begin = inside if "<!--" not in text[:inside] else 0
        found = [m for m in self.pattern.finditer(text, begin) if m[1]]
        if found and self.head is None:
            self.head = text[:found[0].start()]
        self.rest, self.held, self.size = text[found[-1].end():] if found else text, [], 0
        return [(m[1], m[0]) for m in found]


def read_elements(spark: SparkSession, path: str | list[str], tags: Sequence[str]) -> DataFrame:
    """``tag, xml`` of every element with one of these names, with or without an end tag.

    Tasks read blocks of a file, which begin and end anywhere.  An element that crosses from
    one block to the next is left over at both; the leftovers of a file, which are two short
    texts for each block, are put together in a second pass.  ``tags`` should name all kinds
    of elements that the file consists of, as anything else is kept with the leftovers.
    """
    pattern = complete_element(tags)
    pieces = spark.read.text(path, lineSep=">").select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], BlockScanner, list[tuple[str, str]]]]:
        """Each block with its scanner and the elements found since the last time."""
        here, scanner = None, BlockScanner(pattern)
        for batch in batches:
            file, block = batch["file"].to_numpy(), batch["block"].to_numpy()
            borders = np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1
            for begin, end in zip([0, *borders], [*borders, len(file)], strict=True):
                if begin == end:
                    continue
                if here != (file[begin], block[begin]):
                    if here:
                        yield here, scanner, scanner.scan()
                    here, scanner = (file[begin], block[begin]), BlockScanner(pattern)
                yield here, scanner, scanner.add(">".join(batch["value"].slice(begin, end - begin).to_pylist()) + ">")
        if here:
            yield here, scanner, scanner.scan()

    def rows(found: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], names=["tag", "xml"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in blocks(batches):
            yield rows(found)

    def leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = {here: scanner for here, scanner, _ in blocks(batches)}
        yield pa.RecordBatch.from_arrays(
            [pa.array([file for file, _ in ends], pa.int64()), pa.array([block for _, block in ends], pa.int64()),
             pa.array([(s.head or "") + s.rest for s in ends.values()], pa.string())], names=["file", "block", "text"])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                yield rows([(m[1], m[0]) for m in pattern.finditer(text) if m[1]])

    ends = pieces.mapInArrow(leftovers, "file long, block long, text string").groupBy("file").agg(
        F.array_sort(F.collect_list(F.struct("block", "text"))).alias("ends"))
    crossing = ends.select(F.array_join(F.transform("ends", lambda e: e["text"]), "").alias("text"))
    return pieces.mapInArrow(whole, "tag string, xml string").union(crossing.mapInArrow(put_together, "tag string, xml string"))


def read_citations(spark: SparkSession, path: str | list[str], row_tag: str = "MedlineCitation") -> DataFrame:
    """Citation records in the shape of the ``citations`` table (one row per record element)."""
    raw = read_records(spark, path, row_tag, CITATION_XML_SCHEMA)
    authors = F.transform(F.col("Article.AuthorList.Author"),
                          lambda a: F.struct(a["LastName"].alias("last_name"), a["ForeName"].alias("fore_name")))
    keywords = F.flatten(F.transform(F.col("KeywordList"), lambda kl: F.transform(kl["Keyword"], lambda k: k["_VALUE"])))
    return raw.select(
        F.col("PMID._VALUE").alias("pmid"), authors.alias("authors"),
        F.when(F.size(F.filter("Article.Language", lambda x: x.isNotNull())) > 0,
               F.array_join(F.col("Article.Language"), "")).alias("language"),
        F.transform(F.col("MeshHeadingList.MeshHeading"), lambda m: m["DescriptorName"]["_VALUE"]).alias("descriptors"),
        keywords.alias("keywords"),
    )


def read_map_elements(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Map nodes, ways and relations in the shape of the ``map_elements`` table, with all text as it stands."""
    exact = {"ignoreSurroundingSpaces": "false", "nullValue": "\u0000"}  # no attribute can hold that character
    raw = read_elements(spark, path, MAP_ELEMENTS).select("tag", parsed(F.col("xml"), MAP_XML_SCHEMA, **exact).alias("r"))
    return raw.select(
        F.col("r._id").alias("id"), F.col("tag").alias("kind"), F.col("r._visible").alias("visible"),
        F.col("r._version").alias("version"), F.col("r._changeset").alias("changeset"), F.col("r._timestamp").alias("timestamp"),
        F.col("r._user").alias("user"), F.col("r._uid").alias("uid"), F.col("r._lat").alias("lat"), F.col("r._lon").alias("lon"),
        F.transform("r.tag", lambda t: F.struct(t["_k"].alias("k"), t["_v"].alias("v"))).alias("tags"),
        F.transform("r.nd", lambda n: n["_ref"]).alias("node_refs"))


def read_postings(spark: SparkSession, path: str | list[str], row_tag: str = "result") -> DataFrame:
    """Job-search results in the shape of the ``postings`` table."""
    raw = read_records(spark, path, row_tag, POSTING_XML_SCHEMA)
    return raw.select("jobkey", "jobtitle", "company", "city", "state", "date", "snippet", "url", "latitude",
                      "longitude", F.col("formattedRelativeTime").alias("formatted_relative_time"))
