"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, sources are mixed to their
weights, and the mix is packed into sequences. Each stage takes (spark, docs, data_dir) and returns
a DataFrame; ``run`` writes each stage's result and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.common import perhaps_among, read_table, written
from ridelens.llm.jaccard import similar_documents
from ridelens.llm.mixing import mix, mixed_text
from ridelens.llm.packing import SEQUENCE, pack
from ridelens.llm.tokens import token_pieces
from ridelens.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier, fitted to the folder's labels, doesn't hold to be toxic."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams are four fifths alike.

    Rows are told apart by a hash of id and text, so different texts with the same id are documents of their own.
    """
    keyed = docs.withColumns({"_own_id": F.col("doc_id"), "doc_id": F.xxhash64("doc_id", "text")})
    groups = similar_documents(keyed, words=5, percent=80)
    copies = F.count("*").over(Window.partitionBy("doc_id"))
    grouped = groups.withColumn("_rows", copies).where("doc_id <> component_id or _rows > 1")
    others = written(grouped.select("doc_id", "component_id").distinct(), "near-duplicates")
    marked = perhaps_among(keyed, others)
    checked = marked.where("_perhaps").join(others, "doc_id", "left").where("component_id is null or component_id = doc_id")
    single = checked.dropDuplicates(["doc_id", "_own_id"])
    columns = [F.col("_own_id").alias("doc_id") if c == "doc_id" else c for c in docs.columns]
    return marked.where("not _perhaps").select(*columns).union(single.select(*columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many words as there are, shared among the sources by weight; a document taken twice comes twice."""
    mixed = mixed_text(docs, mix(docs, share=1.0, block_words=256))
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, and where in which sequence they go."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, SEQUENCE).withColumn("piece", F.monotonically_increasing_id())
    pieces = written(pieces, "token-pieces")
    return pack(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
