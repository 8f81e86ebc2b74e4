"""The operators of this package applied to whole tables.

Each function takes a session and the folder that holds the tables as Parquet
and returns one row per document, query or draw.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundstage.llm import fingerprints, minhash, mixing, neighbours, ngram, phrases, pieces, quality, quality_rules, suffix_dedup, token_files, toxicity, vector_codes
from soundstage.session import materialize, read_table, stored


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out from learning."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return _judged(quality.score_quality(docs.select("doc_id", "text"), labels.where(_fold(3) != 1)), 0.5)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return _judged(toxicity.score_toxicity(docs.select("doc_id", "text"), labels.where(_fold(3) != 1)), toxicity.THRESHOLD)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The reading schedule of a mixture that repeats no source more than twice."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "pass", "position")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose last third comes from the next document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    docs = fingerprints.with_next(docs, ["text"]).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")), F.substring("next.text", F.lit(1), third))
    docs = docs.withColumn("edited", edited)
    for name, text in (("own", F.col("text")), ("other", F.col("edited")), ("beside", F.col("next.text"))):
        docs = docs.withColumn(name, fingerprints.paragraphs(text))
    docs = docs.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "own", "other", "beside")
    for name in ("own", "other", "beside"):
        docs = docs.withColumn(f"{name}_cells", fingerprints.table(F.col(name)))
    near = lambda name: fingerprints.likeness(
        F.col("own"), F.col(name), fingerprints.differences(F.col("own"), F.col(name), F.col("own_cells"), F.col(f"{name}_cells"))
    )
    return docs.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.fingerprint(F.col("own"), F.col("own_cells")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("other"), F.col("other_cells")).alias("edited_fingerprint"),
        near("other").alias("near_edited"), near("beside").alias("near_next"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return minhash.near_duplicates(read_table(spark, sf_dir, "documents"), words=3, percent=85)


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur anywhere else."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely a word model finds every document; a seventh of them is held out from learning."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = ngram.score_texts(docs, _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids, written to files and read back from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    files = token_files.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_documents(materialize(files))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    table = pieces.PieceTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    decoded = pieces.encode_and_decode(docs, table)
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def vector_codes_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's code, its error and that of all vectors with its label."""
    coded, books = vector_codes.encode(read_table(spark, sf_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.concat_ws("", digits).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest two- and three-word phrases of each language."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"))


def documents_by_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's rule measures and whether it is kept; a third of the labels is held out from learning."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_rules.fit(docs, read_table(spark, sf_dir, "labels").where(_fold(3) != 1))
    judged = quality_rules.apply_rules(docs, model)
    return judged.select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "kept", "score", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    )
