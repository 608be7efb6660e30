"""Cleaning a text corpus for language-model training and packing it into sequences.

``run`` applies the stages in order.  Each takes the documents that the stage
before kept, and its result is stored as Parquet before the next one reads it:
a stage that fails can be run again without those before it, and no stage
depends on the executors of another.

All stages but the last return the columns of ``documents``; ``n_chars``, where
there is one, follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.compression_toxicity import score_toxicity, train_toxicity
from ledgerlens.llm.frequent_lines import drop_frequent_lines, line_holders
from ledgerlens.llm.gap_packing import count_pieces, pack_pieces, token_pieces
from ledgerlens.llm.secret_ownership import mask_secrets
from ledgerlens.llm.shingle_tiles import shingle_groups
from ledgerlens.llm.spot_signatures import SMALL_ROWS
from ledgerlens.session import materialize, new_run_dir


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the texts of ``changed`` and their ``n_chars``."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def _alone(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and, in ``row``, the other columns of ``docs``, where no operator can mistake them for its own."""
    rest = [name for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("row"))


def _together(docs: DataFrame, alone: DataFrame) -> DataFrame:
    """The rows of ``alone`` with the columns of ``docs``."""
    return _like(docs, alone.select("doc_id", "text", *(F.col("row")[name].alias(name) for name in docs.columns if name not in ("doc_id", "text"))))


def _with_row_id(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` for each pair of id and text: the id itself, or a large hash for further texts under it."""
    doc_id, text = F.col("doc_id").cast("long"), F.xxhash64("text")
    shared = materialize(docs.groupBy(doc_id.alias("shared_id")).agg(F.min(text).alias("first_text"), F.max(text).alias("last_text"))
                         .where("first_text <> last_text").select("shared_id", "first_text"))
    if shared.count() < SMALL_ROWS:  # then texts need not move to meet them
        shared = F.broadcast(shared)
    further = F.lit(2**62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**62))
    return (docs.join(shared, doc_id == F.col("shared_id"), "left")
            .withColumn("row_id", F.when(text != F.col("first_text"), further).otherwise(doc_id)).drop("shared_id", "first_text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that look toxic to a model fitted on the table ``labels``."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _together(docs, score_toxicity(_alone(docs), model).where("toxicity < 0.5"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that at least 10 unrelated documents share from all documents.

    Copies and near copies of a document count once.  Otherwise they would make each
    other's lines frequent, and the one that the next stage keeps would have lost
    what they have in common.
    """
    return _together(docs, drop_frequent_lines(line_holders(_alone(docs), "holder"), holder="holder"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (5-word shingles, likeness 0.8 or more).

    Different texts under one id are separate documents: all but one of them
    come after the others in this order.  Rows without an id all stay.
    """
    known = _with_row_id(_alone(docs.where("doc_id is not null")))
    copies = (shingle_groups(known.select(F.col("row_id").alias("doc_id"), "text"))
              .where("doc_id <> component_id").select(F.col("doc_id").alias("row_id")).distinct())
    kept = known.join(copies, "row_id", "left_anti").dropDuplicates(["row_id"])
    return _together(docs, kept).unionByName(docs.where("doc_id is null"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, tokens and keys, but for examples that many sources have."""
    return _like(docs, mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(token_pieces(docs, tokenizer), count_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("frequent lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
