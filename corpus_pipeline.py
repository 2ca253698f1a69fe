"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory. Stage output is
checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from hexcast.llm.decontamination import decontaminate
from hexcast.llm.language import identify_languages, train_language_model
from hexcast.llm.near_duplicates import drop_near_duplicates
from hexcast.llm.packing import explode_pieces, pack_documents
from hexcast.llm.secret_scan import redact_secrets, train_secret_tagger
from hexcast.llm.tokenizer import SharedTokenizer
from hexcast.sources import Namespace
from hexcast.sources.scratch import temporary_steps

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering at least half of its words.

    The model is trained on the input's `lang` column. If no document is labelled, every text with a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified = identify_languages(
        docs.select(struct("*").alias("row"), "text"), model
    )
    return identified.filter(col("score") >= MIN_LANGUAGE_SHARE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingles, similarity threshold 0.8), keeping the lowest id in each cluster.

    Texts without words never match other documents. Exact duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in `benchmark` passages. Rows with null text are kept."""
    return decontaminate(docs, Namespace(spark, sf_dir).read("benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for modified texts. No rows are dropped."""
    redacted = redact_secrets(
        docs.select(struct("*").alias("row"), "text"), train_secret_tagger(docs)
    )
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per piece with its position and token ids.

    A null or empty text produces only the end-of-text token.
    """
    return explode_pieces(pack_documents(docs, SharedTokenizer(spark)))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result.

    Each stage writes a table of the same name to the `output` namespace. A rerun with the same output and unchanged
    inputs resumes from the first incomplete stage.
    """
    source_ns = Namespace(spark, sf_dir)
    output_ns = Namespace.for_output(spark, output)
    docs = source_ns.read("documents")
    input_states = [source_ns.state_of(name) for name in ("documents", "benchmark")]
    for name, stage in STAGES:
        table = output_ns.table(name)
        if table.get_property("inputs") != input_states:
            with temporary_steps(spark):
                table.replace(stage(spark, docs, sf_dir), inputs=input_states)
        docs = table.read()
    return docs
