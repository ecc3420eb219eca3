"""From raw documents to packed training sequences.

``run`` applies ``STAGES`` in order.  Each stage takes the documents that the
one before it kept, as a written table, and returns those that it keeps; the
last one returns the places of their pieces in training sequences.

A stage begins by deleting the intermediate tables of those before it, so write
what a stage returns before you call the next one, as ``run`` does.  Stages keep
all columns of the documents, whatever they are called, and give an empty
table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.exact_dedup import find_copies
from demandcast.llm.language import UNKNOWN, identify_languages
from demandcast.llm.mixing import mix_sources
from demandcast.llm.near_dedup import find_near_copies
from demandcast.llm.packing import pack_documents
from demandcast.llm.queries import tokenizer_file
from demandcast.llm.storage import drop_stored, read_input, stored, written


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, as they may share an id or have none, and that column's name."""
    drop_stored(docs.sparkSession)
    name = _free_name(docs, "row")
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def _free_name(docs: DataFrame, name: str) -> str:
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keep(rows: DataFrame, numbers: DataFrame, name: str) -> DataFrame:
    return rows.join(numbers, name, "left_semi").drop(name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language: null, or without a letter.

    Where no text with letters has a label, there is no language to tell, and
    the letters alone decide.
    """
    lettered = F.col("text").rlike(r"\p{L}")
    if docs.where(lettered & F.col("lang").isNotNull()).isEmpty():
        return docs.where(lettered)
    rows, number = _numbered(docs)
    found = identify_languages(rows, rows, number)
    return _keep(rows, found.where(F.col("lang_pred") != UNKNOWN), number)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with the same text but for the case of A to Z, whatever their ids."""
    rows, number = _numbered(docs)
    return _keep(rows, find_copies(rows, number).where("kept"), number)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words, whatever their ids."""
    rows, number = _numbered(docs)
    return _keep(rows, find_near_copies(rows, id_col=number).where("kept"), number)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their shares; a document is repeated as often as the mix takes it."""
    rows, number = _numbered(docs)
    times = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(_free_name(docs, "copy"))
    taken = mix_sources(rows, number).where("copies > 0").select(number, times)
    return rows.join(taken, number).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    drop_stored(spark)
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``data_dir``."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
