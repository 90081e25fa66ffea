"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is persisted.

Every stage takes a SparkSession, the previous stage's output and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from strayfinder.llm.corpus import load, vocabulary_path
from strayfinder.llm.jaccard.join import drop_near_duplicates
from strayfinder.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER
from strayfinder.llm.language import LanguageModel, has_letter
from strayfinder.llm.line_dedup import drop_common_lines
from strayfinder.llm.packing import pack_documents
from strayfinder.llm.personal_data.detection import mask_personal_data
from strayfinder.sources.output import JobOutput
from strayfinder.sources.scratch import scratch_scope

MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop documents that match no known language.

    Null texts and texts without letters are always dropped. If no document is labeled, only those are dropped.
    """
    model = LanguageModel.fit(docs)
    return docs.filter(
        model.predict("text")["score"] >= MIN_LANGUAGE_SCORE
        if model.languages
        else has_letter("text")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Documents are kept even if their text becomes empty."""
    return _with_lengths(drop_common_lines(docs, with_counts=False))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one lowest-ID document per cluster. All empty texts are kept."""
    return drop_near_duplicates(docs)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. All documents are kept, and null text becomes an empty string."""
    return _with_lengths(docs.withColumn("text", mask_personal_data("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into token sequences. Return one row per chunk, with its token IDs and checksum."""
    chunks = pack_documents(docs, vocabulary_path(PACKING_TOKENIZER), PACKING_END_ID)
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_copies),
    ("personal_data", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written under its stage name and read back."""
    output = JobOutput(spark, output_dir)
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
