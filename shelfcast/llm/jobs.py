"""Jobs that apply the corpus operators to full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import secret_scan
from shelfcast.llm.jaccard import JaccardJoin
from shelfcast.llm.line_dedup import LineDedup
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.quality import evaluate_quality, learn_quality_rules
from shelfcast.llm.sentence_pieces import PieceModel, ids_to_bytes
from shelfcast.llm.tables import read_corpus_table, read_labels, resolve_tokenizer_path
from shelfcast.llm.token_pieces import tokenize_and_split
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.llm.urls import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Minimum score at which a text is classified as toxic.
TOXICITY_THRESHOLD = 0.5


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: tuple[Rule, ...] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to boosted trees."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the evaluation holdout. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the holdout set."""
    labels = read_labels(spark, data_dir, "toxic").filter(~_is_held_out())
    return ToxicityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    score = fit_toxicity(spark, data_dir).score("text")
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def piece_digests(
    spark: SparkSession, data_dir: str, *, model_file: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Encode and decode each document, returning digests of both outputs for auditing."""
    model = PieceModel.load(spark, resolve_tokenizer_path(model_file))
    return model.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_to_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2(model.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents into connected components."""
    return JaccardJoin(width, threshold).components(
        read_corpus_table(spark, data_dir, "documents")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a match digest."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", secret_scan.find_secret_spans("text").alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, read_labels(spark, data_dir, "quality"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(documents, rules).select(
        "doc_id",
        *(f"statistics.{name}" for name in count_cols),
        "base_failed",
        "kept",
        "rejected_by",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one word."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return LineDedup().apply(documents).select("doc_id", "text", "n_lines_dropped")


def place_documents(
    documents: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Assign each piece a sequence and offset, replacing its token ids with a checksum."""
    pieces = tokenize_and_split(
        documents, resolve_tokenizer_path(tokenizer), capacity, end_id
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, splitting only those over that length."""
    return place_documents(read_corpus_table(spark, data_dir, "documents"))
