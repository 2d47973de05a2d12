"""Jobs that run each corpus operator with default settings on a directory of Parquet tables."""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    transform,
)

from carrel.llm.chat import format_conversations, parse_turns, extract_trained_text
from carrel.llm.exact_dedup import mark_exact_duplicates, normalize_text
from carrel.llm.hamming_search import find_nearest_codes, sign_code
from carrel.llm.language_id import fit_language_model, identify_languages
from carrel.llm.license_scan import scan_licenses
from carrel.llm.mixing import Mixer, Source, capped_targets, word_count
from carrel.llm.near_dedup import near_duplicate_groups
from carrel.llm.packing import pack_documents
from carrel.llm.span_dedup import remove_repeated_spans
from carrel.llm.style_tree import extract_main_text
from carrel.session import materialize


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained doc_id, duplicate group size and normalized text hash for each document."""
    docs = read_table(spark, data_dir, "documents")
    # The hash is only a passthrough column. Computing it first avoids shuffling unique texts to build the report.
    marked = mark_exact_duplicates(
        docs.select(
            "doc_id", "text", sha2(normalize_text("text"), 256).alias("text_sha256")
        )
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format `turns` and return their `conversation_digests`.

    The digests need whole conversations, so a single shuffle on conv_id serves both steps.
    """
    return conversation_digests(format_conversations(turns.repartition("conv_id")))


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted `segments` and hash each conversation's turns and loss-span text to audit the chat template.

    Hashing takes its input as a single value, so unlike formatting, this requires each conversation to fit in one row.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    segment_struct = struct(
        col("segment").isNull(),
        "segment",
        array_join(lines, "").alias("lines"),
        extract_trained_text("formatted", "loss_spans").alias("trained"),
    )
    parsed = segments.withColumn("turns", parse_turns("formatted"))
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(length("formatted")).alias("formatted_chars"),
        sort_array(collect_list(segment_struct)).alias("parts"),
    )
    return conversations.withColumn("trained", array_join("parts.trained", "")).select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.lines", ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_step: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbors by sign code for each embedding whose ID is divisible by `query_step`."""
    codes = read_table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code("embedding").alias("code")
    )
    codes = materialize(codes)
    queries = codes.filter(col("vec_id") % query_step == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return find_nearest_codes(queries, codes, k)


def default_mix_targets(source_sizes: dict[Source, int]) -> dict[Source, float]:
    """Return targets for a corpus-sized mix, weighting sources 1, 2, 3, 1, ... with at most three passes over each."""
    weights = dict(zip(source_sizes, cycle((1, 2, 3)), strict=False))
    return capped_targets(
        source_sizes, weights, sum(source_sizes.values()), max_passes=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the default mix, with its size and its source's size and target.

    Rows with a duplicate or null doc_id are reported separately, each with its own count.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    doc_sizes = materialize(docs.withColumn("row", monotonically_increasing_id()))
    mixer = Mixer(doc_sizes, col("size"))
    targets = default_mix_targets(mixer.source_sizes)
    sampled_counts = (
        mixer.draw(targets).groupBy("row").agg(F.sum("taken").alias("taken"))
    )
    sources = [
        (source, size, targets[source]) for source, size in mixer.source_sizes.items()
    ]
    sources = broadcast(
        spark.createDataFrame(sources, "name string, source_size long, target double")
    )
    report = doc_sizes.join(sampled_counts, "row", "left").join(
        sources, col("source").eqNullSafe(col("name"))
    )
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document and count the sentences and words removed."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_sentences", "removed_words")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their match positions."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "matches"
    )


def pack_with_defaults(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Pack `docs` into sequences of 2048 byte-level BPE tokens. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return pack_documents(docs, tokenizer_file, window=2048, end_id=1)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    chunks = pack_with_defaults(read_table(spark, data_dir, "documents"), tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        document_licenses,
        exact_duplicates,
        formatted_conversations,
        near_duplicates,
        nearest_embeddings,
        packed_pieces,
        page_texts,
        source_mix,
        texts_without_repeats,
    )
}
