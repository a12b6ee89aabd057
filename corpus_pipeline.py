"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the ``documents`` schema. Null and
empty texts pass every filter and are packed as a single end-of-document token. Rows with a null id get no special
handling, the third stage deduplicates identical rows, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterworks.llm.decontamination import filter_contaminated_documents
from meterworks.llm.frames import stored
from meterworks.llm.jaccard_join import remove_near_duplicates
from meterworks.llm.line_dedup import deduplicate_document_lines
from meterworks.llm.packing import pack_documents
from meterworks.llm.queries import read_labels, read_table, load_word_vocabulary
from meterworks.llm.toxicity import fit_toxicity_model, filter_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents with a toxicity probability above 0.5."""
    return filter_toxic_documents(
        docs, fit_toxicity_model(docs, read_labels(spark, sf_dir, "toxic"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that contain only duplicate lines."""
    return deduplicate_document_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    return filter_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack their chunks, including token ids, into 2,048-token sequences."""
    return pack_documents(docs, load_word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
