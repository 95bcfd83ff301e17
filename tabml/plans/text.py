"""Text jobs: fine-tuning pairs from chat turns and personal-data masking in documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir, run_dir
from tabml.sources.tables import read_table

# Personal-data patterns: name, regular expression, replacement token.  Each is
# applied to what the ones before it left, so a card or address is no phone number.
PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "[EMAIL]"),
    ("credit_card", r"\b(?:\d{4}[ -]?){3}\d{4}\b", "[CARD]"),
    ("ip_address", r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b", "[IP]"),
    ("phone", r"\+?\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}", "[PHONE]"),
]
NAME = r"[A-Z][a-z]+(?: [A-Z][a-z]+)?"
TITLED = rf"\b(?:Mr|Mrs|Ms|Dr)\.? ({NAME})"
# Every two capitalised words in a row, overlapping ones too.
FULL_NAME = r"(?=\b([A-Z][a-z]+ [A-Z][a-z]+)\b)"


def prompt_completion_pairs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user turn followed by an assistant turn becomes (prompt, ' ' + completion).

    The next turn is the smallest greater turn number of the conversation, read
    off its distinct turn numbers.  The pairs are written once; the JSON lines hold only
    prompt and completion.
    """
    ensure_checkpoint_dir(spark)
    turns = read_table(spark, base_dir, "conversations").distinct().where("turn is not null")
    following = F.lead("turn").over(Window.partitionBy("conv_id").orderBy("turn"))
    numbers = turns.select("conv_id", "turn").distinct().withColumn("_next_turn", following)
    users = turns.where((F.col("role") == "user") & F.col("text").isNotNull()).join(numbers, ["conv_id", "turn"])
    replies = turns.where((F.col("role") == "assistant") & F.col("text").isNotNull()).select(
        "conv_id", F.col("turn").alias("_next_turn"), F.col("text").alias("_reply"))
    pairs = users.join(replies, ["conv_id", "_next_turn"]).select(
        "conv_id", "turn", F.col("text").alias("prompt"), F.concat(F.lit(" "), F.col("_reply")).alias("completion")).checkpoint()
    pairs.select("prompt", "completion").write.mode("errorifexists").json(
        out_dir or run_dir(spark, "prompt_completion_pairs"))
    return pairs


def known_names(docs: DataFrame) -> DataFrame:
    """Per ``doc_id`` the names to mask wherever they stand in the text, longest first.

    These are the words of names that follow a title in the same text, and full names that
    follow a title in any text.  The corpus's names are joined, not broadcast.
    """
    titled = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(TITLED), 1)).alias("name"))
    own = titled.select("doc_id", F.explode(F.split("name", " ")).alias("name"))
    people = titled.where(F.col("name").contains(" ")).select("name").distinct()
    full = docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(FULL_NAME), 1))).alias("name"))
    names = own.union(full.join(people, "name").select("doc_id", "name")).groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    longest_first = F.reverse(F.array_sort(F.transform("names", lambda n: F.struct(F.length(n).alias("size"), n.alias("name")))))
    return names.select("doc_id", longest_first["name"].alias("names"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Counts of each kind of personal data and ``masked_text`` for each row of ``docs`` (doc_id, text).

    A person counts as known once a title (Mr, Mrs, Ms, Dr) stands before the
    name; see :func:`known_names`.  Null texts stay null, with no finds.
    """
    masked, counts = F.col("text"), []
    for name, pattern, token in PII_PATTERNS:
        counts.append(F.coalesce(F.regexp_count(masked, F.lit(pattern)), F.lit(0)).alias(f"{name}_count"))
        masked = F.regexp_replace(masked, pattern, token)
    rows = docs.join(known_names(docs), "doc_id", "left").select("doc_id", "names", *counts, masked.alias("masked"))
    untitled = F.regexp_replace("masked", TITLED, "[NAME]")
    known = F.concat(F.lit(r"\b(?:"), F.array_join("names", "|"), F.lit(r")\b"))
    named = F.regexp_count("masked", F.lit(TITLED)) + F.when(F.col("names").isNotNull(), F.regexp_count(untitled, known)).otherwise(0)
    return rows.select(
        "doc_id", *(f"{name}_count" for name, _, _ in PII_PATTERNS), F.coalesce(named, F.lit(0)).alias("person_name_count"),
        F.when(F.col("names").isNotNull(), F.regexp_replace(untitled, known, F.lit("[NAME]"))).otherwise(untitled).alias("masked_text"))


def mask_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of each kind of personal data and the masked text (whole texts)."""
    return mask_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))
