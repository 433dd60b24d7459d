"""Jobs that run each corpus operator with production settings on the tables in one directory.

``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``, and
``embeddings`` has ``vec_id`` and ``embedding``. Vocabularies are read from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm.labels import in_fold
from quayside.llm.merge_dropout import encode_pieces
from quayside.llm.near_duplicates import NearDuplicates
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.packing import cut_pieces, pack_pieces
from quayside.llm.quality_classifier import fit_quality
from quayside.llm.quality_rules import apply_quality_rules
from quayside.llm.secret_scan import PATTERN_KINDS, SecretScanner
from quayside.llm.token_store import write_token_store
from quayside.llm.tokens import tokenize, vocabulary_path
from quayside.llm.toxicity import fit_toxicity

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_TOKENS = 4096
DECISION_SCORE = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.literal_path(f"{folder}/{name}.parquet"))


def screen_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and if it passes the limits and isolation forest."""
    docs_df = read_table(spark, folder, "documents")
    labels_df = read_table(spark, folder, "labels")
    return apply_quality_rules(docs_df, labels_df)


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding."""
    vectors_df = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = in_fold(4, 2)
    model = fit_quality(
        docs_df, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return _predict_labels(docs_df, is_held_out, model.score())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = in_fold(3, 1)
    model = fit_toxicity(
        docs_df, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return _predict_labels(docs_df, is_held_out, model.score())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces_df = split_documents_into_pieces(read_table(spark, folder, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    metadata_df = pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(metadata_df, SEQUENCE_TOKENS)


def split_documents_into_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents and split any that exceed the training sequence length."""
    return cut_pieces(
        tokenize(docs_df, vocabulary_path(WORD_VOCABULARY), END_ID), SEQUENCE_TOKENS
    )


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    docs_df = read_table(spark, folder, "documents")
    path = storage.create_scratch_folder(spark).path
    stored_df = write_token_store(
        docs_df, path, vocabulary_path(WORD_VOCABULARY), END_ID
    ).read()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash pattern matches."""
    spans = SecretScanner(vocabulary_path(BYTE_RANKS)).spans()
    scanned_df = read_table(spark, folder, "documents").select(
        "doc_id", spans.alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans_col: Column) -> Column:
        parts = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def sample_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to piece ids with 10% BPE dropout, verified by round-trip decoding."""
    docs_df = read_table(spark, folder, "documents")
    return encode_pieces(docs_df, vocabulary_path(PIECE_MODEL), dropout=0.1)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return NearDuplicates().groups(read_table(spark, folder, "documents"))


def _predict_labels(
    docs_df: DataFrame, is_held_out: Column, score: Column
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= DECISION_SCORE).cast("int")
    )
