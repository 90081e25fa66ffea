"""Report jobs that each apply one operator to a corpus table. Large texts and token ID arrays are output as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from strayfinder.llm.corpus import load, vocabulary_path
from strayfinder.llm.embeddings.dedup import cosine_clusters
from strayfinder.llm.jaccard.join import jaccard_clusters
from strayfinder.llm.language import LanguageModel
from strayfinder.llm.licences.catalogue import built_in_licences, read_licences
from strayfinder.llm.licences.scan import scan_licences
from strayfinder.llm.line_dedup import drop_common_lines
from strayfinder.llm.packing import pack_documents
from strayfinder.llm.personal_data.detection import find_personal_data
from strayfinder.llm.personal_data.patterns import PATTERN_KINDS
from strayfinder.llm.sentence_pieces import SentencePieces
from strayfinder.llm.warc.reader import read_archives, resolve_revisits
from strayfinder.llm.warc.writer import write_archives
from strayfinder.sources.scratch import new_scratch_path
from strayfinder.sources.sizes import repartition_for_compute

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span count per pattern, a digest of those spans, and all spans as ``kind:start:end``."""
    detections = load(spark, data_dir, "documents").select(
        "doc_id", find_personal_data("text").alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def licence_scan(
    spark: SparkSession, data_dir: str, licence_dir: str | None = None
) -> DataFrame:
    """Return each document's canonical digest, full-text licence match, and line-level licence notices.

    The text files in ``licence_dir`` extend the built-in catalogue.
    """
    catalogue = built_in_licences(spark)
    if licence_dir:
        catalogue = catalogue.unionByName(read_licences(spark, licence_dir))
    scan_results = scan_licences(_read_repartitioned_texts(spark, data_dir), catalogue)
    return scan_results.withColumn("notices", array_join("notices", ","))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of common lines dropped, and digest of the remaining text."""
    cleaned = drop_common_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = PACKING_END_ID,
) -> DataFrame:
    """Return each chunk's position in its document and packed sequence, and the checksum of its token IDs."""
    chunks = pack_documents(
        load(spark, data_dir, "documents"), vocabulary_path(tokenizer), end_id
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to a new directory (in scratch space by default) and read the records back."""
    output_dir = archive_dir or new_scratch_path(spark)
    write_archives(load(spark, data_dir, "pages"), output_dir)
    return resolve_revisits(read_archives(spark, output_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. A quarter of documents are ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = load(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = LanguageModel.fit(documents.filter("NOT held_out"))
    predictions = documents.select(
        "doc_id", "held_out", model.predict("text").alias("prediction")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("prediction.language").alias("lang_pred"),
        "prediction.score",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its component, and whether it is kept."""
    return cosine_clusters(load(spark, data_dir, "embeddings"))


def shingle_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, near-duplicate component, and link count."""
    clusters = jaccard_clusters(load(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token IDs and decoded text."""
    tokenizer = SentencePieces(spark, vocabulary_path(model))
    tokenized = _read_repartitioned_texts(spark, data_dir).select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    )
    return tokenized.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("trip.ids").cast("ARRAY<STRING>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def _read_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document texts for expensive per-row work, repartitioning tables too small to be read in parallel."""
    return repartition_for_compute(
        load(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", effort=20
    )
