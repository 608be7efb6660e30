"""The operators applied to whole tables of a folder.

Every function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, and returns one row for each
document, piece or vector.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import (centroid_search, compression_toxicity, frequent_lines, gap_packing, merkle_manifest, mixture_shards, pieces,
                            repeated_passages, secret_ownership, shingle_tiles, spot_signatures, token_files, vector_tiles)
from ledgerlens.session import new_run_dir


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has."""
    kept = repeated_passages.drop_repeated_passages(_documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents and an edited copy of each, and compare them."""
    found = spot_signatures.compare_with_edits(_documents(spark, sf_dir))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        spot_signatures.fingerprint(F.col("signatures")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("signatures"), F.col("edited_signatures"), least=0).alias("near_edited"),
        spot_signatures.likeness(F.col("signatures"), F.col("next_signatures"), least=0).alias("near_next"))


def frequent_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that at least 10 documents share."""
    kept = frequent_lines.drop_frequent_lines(_documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text into SentencePiece ids and decode them again.

    Returns ``doc_id``, ``piece_ids``, ``n_pieces`` and ``decoded_sha256`` of the decoded text.
    """
    model = _tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(_documents(spark, sf_dir).select("doc_id", "text"), model)
    return pieces.decode_pieces(encoded, model).select(
        "doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and summarise each document from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_documents(spark, sf_dir), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find secrets in all documents, but for widely copied strings of no known pattern; a document's ``source`` is its owner."""
    found = secret_ownership.find_secrets(_documents(spark, sf_dir), example_owners=secret_ownership.EXAMPLE_OWNERS)
    return secret_ownership.digest_spans(found)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    docs = _documents(spark, sf_dir)
    return gap_packing.pack_pieces(gap_packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json")), gap_packing.count_pieces(docs))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9."""
    return vector_tiles.link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def shingle_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose sets of 3-word shingles have a Jaccard likeness of at least 0.9."""
    return shingle_tiles.shingle_groups(_documents(spark, sf_dir), length=3, alike=(90, 100))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that has seen the labels of four fifths of them."""
    docs = _documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = compression_toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = compression_toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all embeddings of 64 components around 8 centroids."""
    found = centroid_search.cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), clusters=8, rounds=10, dimensions=64)
    inertia = F.col("inertia").cast("long")
    clusters = found.centroids.select(
        "cluster", inertia.alias("cluster_inertia"), F.sum(inertia).over(Window.partitionBy(F.lit(0))).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.vectors.join(F.broadcast(clusters), "cluster").select(  # 8 rows
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents over 8 shards of equal length, each with the whole table's mixture of sources."""
    docs = _documents(spark, sf_dir).select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return mixture_shards.mixture_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove for each document that it belongs to the table, after a third of the texts were lower-cased behind the manifest's back."""
    docs = _documents(spark, sf_dir)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    rest = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", merkle_manifest.leaf_digest(*rest, F.col("text")).alias("leaf"),
                         merkle_manifest.leaf_digest(*rest, text).alias("found_leaf"))
    siblings = F.transform("proof", lambda level: F.concat(level["before"], level["after"]))
    return merkle_manifest.merkle_manifest(leaves, part="lang", key="doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        merkle_manifest.folded(F.col("found_leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
