"""Named queries, each applying one operator with its production settings to a full table in ``data_dir``.

Large outputs, such as texts and token ids, are reported as counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.boosted_trees import Forest
from tiercast.llm.byte_bpe import Vocabulary, decode_bytes, encode_documents, pack_ids
from tiercast.llm.chat import format_conversations
from tiercast.llm.decontamination import find_contamination
from tiercast.llm.embedding_dedup import find_near_duplicate_vectors
from tiercast.llm.lm_scoring import score_documents
from tiercast.llm.near_dedup import find_near_duplicate_documents
from tiercast.llm.quality import fit_quality_model, score_quality
from tiercast.llm.sharding import assign_shards, rendezvous_shard
from tiercast.llm.suffix_dedup import remove_repeated_spans
from tiercast.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, create_rules_df
from tiercast.plans.inputs import table_path
from tiercast.runtime import materialise

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SHARD_WEIGHTS = (1.0,) * 8
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(table_path(data_dir, table))


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Fit the quality classifier on the labelled documents, holding out one of five folds."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(0, of=5)
    )
    return fit_quality_model(read_corpus_table(spark, data_dir), train_labels)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        min_cosine=0.93,
        label_col="label",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``. Pages that match no rule are allowed."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents by id to eight equally weighted shards, and report their assignment if a ninth were added."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    rebalanced_shard = rendezvous_shard(F.col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(materialise(records), SHARD_WEIGHTS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, and mark the assistant turns."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode each document; ``n_chars`` is the end offset of its last token."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    return encode_documents(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(pack_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2(decode_bytes("token_ids", vocabulary), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("token_ends", F.lit(-1)), F.lit(0)).alias(
            "n_chars"
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes from the documents."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_spans(read_corpus_table(spark, data_dir), length=200).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds."""
    return score_documents(
        read_corpus_table(spark, data_dir), held_out=_in_fold(2, of=7), order=3
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_documents(
        read_corpus_table(spark, data_dir), similarity=0.75, shingle_words=5
    ).drop("n_rows")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, and flag those held out from training."""
    scored = score_quality(
        read_corpus_table(spark, data_dir),
        fit_corpus_quality_model(spark, data_dir),
        min_score=0.3,
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter."""
    report = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        10,
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
