"""Query normalization, query rewriting with a language model, and rewrite caching."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftmill.functions.clock import utc_day
from siftmill.functions.text import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    render_template,
    has_text,
    strip,
)
from siftmill.operators.groups import (
    with_running_totals,
    top_n_per_group,
    with_group_minimum,
)
from siftmill.operators.retrieval.language_models import (
    ModelLoader,
    call_with_fallback_prompts,
)
from siftmill.runtime import broadcast_if_small, materialize, shuffle_partition_count
from siftmill.sources.outputs import OutputTable

MAX_QUERY_LENGTH = 1000
MAX_REWRITE_LENGTH = 512
CACHE_SIZE = 128
QUOTE_CHARS = "'\""
TURN_GROWTH, MAX_TURNS = 4, 1000

REWRITE_TEMPLATE = """Turn this search into one line of keywords for searching a software manual.
Spell out abbreviations, add close synonyms and leave out filler. Reply with that line only.

<search>
{query}
</search>"""


def _collapse_whitespace(text: Column) -> Column:
    return F.when(
        has_text(text), F.regexp_replace(strip(text), f"{WHITESPACE_PATTERN}+", " ")
    )


def normalize_query(text: Column) -> Column:
    """Trim and collapse whitespace, then truncate to ``MAX_QUERY_LENGTH``. Return null for blank text."""
    return F.substring(_collapse_whitespace(text), 1, MAX_QUERY_LENGTH)


def is_truncated(text: Column) -> Column:
    """Return whether ``normalize_query`` truncates the text, or null for blank text."""
    return F.length(_collapse_whitespace(text)) > MAX_QUERY_LENGTH


def normalized_cache_key(text: Column) -> Column:
    """Hash the text, ignoring case and surrounding whitespace. Return null for blank text."""
    return F.when(has_text(text), F.md5(F.lower(strip(text))))


def clean_rewrite(reply: Column) -> Column:
    """Strip surrounding quotes and whitespace from a model reply. Return null if the result is empty or too long."""
    cleaned = strip(strip(strip(reply), QUOTE_CHARS))
    return F.when(F.length(cleaned).between(1, MAX_REWRITE_LENGTH), cleaned)


def _with_cache_key(searches: DataFrame) -> DataFrame:
    text = F.col("query_text")
    return searches.where(has_text(text)).withColumn(
        "cache_key", normalized_cache_key(text)
    )


def _is_valid_rewrite(reply: str) -> bool:
    """Check whether a task can stop retrying. ``clean_rewrite`` remains the authoritative validation."""
    return (
        0
        < len(reply.strip(WHITESPACE_CHARS).strip(QUOTE_CHARS).strip(WHITESPACE_CHARS))
        <= MAX_REWRITE_LENGTH
    )


def _request_rewrites(
    pending: DataFrame, model: ModelLoader, template: str, max_attempts: int
) -> DataFrame:
    """Return (cache_key, query_id, rewrite_reply) for each key's searches, up to its first success or ``max_attempts``."""
    earliest = top_n_per_group(
        pending, ["cache_key"], [F.col("asked_at"), F.col("query_id")], max_attempts
    )
    attempt = F.struct(
        "rank",
        "query_id",
        render_template(template, query=F.col("query_text")).alias("prompt"),
    )
    return (
        earliest.groupBy("cache_key")
        .agg(F.sort_array(F.collect_list(attempt)).alias("turns"))
        .repartition(shuffle_partition_count(pending), F.xxhash64("cache_key"))
        .select(
            "cache_key",
            "turns.query_id",
            call_with_fallback_prompts(
                model, F.col("turns.prompt"), _is_valid_rewrite
            ).alias("replies"),
        )
        .select(
            "cache_key",
            "query_id",
            F.posexplode("replies").alias("turn", "rewrite_reply"),
        )
        .select(
            "cache_key",
            F.col("query_id")[F.col("turn")].alias("query_id"),
            "rewrite_reply",
        )
    )


def _with_model_replies(
    searches: DataFrame, model: ModelLoader, template: str
) -> DataFrame:
    """Populate ``rewrite_reply`` by sending each uncached key's searches in order until one succeeds or none remain.

    Each pass takes a growing but capped number of searches per key, so a hot key cannot overload a task.
    """
    pending = searches.where(F.col("stored").isNull()).select(
        "cache_key", "asked_at", "query_id", "query_text"
    )
    reply_dfs, max_attempts = [], TURN_GROWTH
    while not reply_dfs or not pending.isEmpty():
        reply_dfs.append(
            materialize(_request_rewrites(pending, model, template, max_attempts))
        )
        resolved_keys = (
            reply_dfs[-1]
            .where(clean_rewrite(F.col("rewrite_reply")).isNotNull())
            .select("cache_key")
        )
        unresolved = pending.join(
            broadcast_if_small(resolved_keys), "cache_key", "anti"
        )
        pending = materialize(unresolved.join(reply_dfs[-1], "query_id", "anti"))
        max_attempts = min(max_attempts * TURN_GROWTH, MAX_TURNS)
    return searches.drop("rewrite_reply").join(
        reduce(DataFrame.union, reply_dfs).drop("cache_key"), "query_id", "left"
    )


def rewrite(
    searches: DataFrame,
    enabled: bool = True,
    model: ModelLoader | None = None,
    cache: DataFrame | None = None,
    template: str = REWRITE_TEMPLATE,
) -> DataFrame:
    """Drop blank searches and add the rewritten, from_cache, rewrite_failed and rewrite_skipped columns.

    A key's ``cache`` entry, or else its earliest valid rewrite, is reused for all later searches with
    that key. Searches with neither fall back to their original text. Replies come from ``model`` if
    given, otherwise from the ``rewrite_reply`` column.
    """
    searches = _with_cache_key(searches)
    if not enabled:
        flags = {
            "from_cache": F.lit(False),
            "rewrite_failed": F.lit(False),
            "rewrite_skipped": F.lit(True),
        }
        return searches.withColumns({"rewritten": F.col("query_text"), **flags})
    if cache is None:
        searches = searches.withColumn("stored", F.lit(None).cast("string"))
    else:
        entries = broadcast_if_small(
            cache.select("cache_key", F.col("rewritten").alias("stored"))
        )
        searches = searches.join(entries, "cache_key", "left")
    if model is not None:
        searches = _with_model_replies(searches, model, template)
    cleaned_reply = clean_rewrite(F.col("rewrite_reply"))
    order_key = F.struct("asked_at", "query_id")
    valid_rewrite = F.when(
        cleaned_reply.isNotNull(),
        F.struct(order_key.alias("turn"), cleaned_reply.alias("text")),
    )
    first_valid = F.col("first")
    cached_rewrite = F.col("stored")
    resolved_rewrite = F.coalesce(
        cached_rewrite, F.when(first_valid.turn <= order_key, first_valid.text)
    )
    return (
        with_group_minimum(searches, "cache_key", valid_rewrite, "first", "query_id")
        .withColumns(
            {
                "rewritten": F.coalesce(resolved_rewrite, "query_text"),
                "from_cache": cached_rewrite.isNotNull()
                | F.coalesce(first_valid.turn < order_key, F.lit(False)),
                "rewrite_failed": resolved_rewrite.isNull(),
                "rewrite_skipped": F.lit(False),
            }
        )
        .drop("first", "stored")
    )


def _cache_writes(searches: DataFrame) -> DataFrame:
    writes = _with_cache_key(searches).select(
        "cache_key",
        clean_rewrite(F.col("rewrite_reply")).alias("rewritten"),
        "query_id",
        F.col("asked_at").alias("written_at"),
    )
    return writes.where(F.col("rewritten").isNotNull())


def cache_usage_columns(entry_count: Column, capacity: int) -> list[Column]:
    """Build the cache_size, max_cache_size and cache_utilization columns from an entry count and a capacity."""
    utilization = F.try_divide(entry_count, F.lit(capacity)).alias("cache_utilization")
    return [
        entry_count.cast("int").alias("cache_size"),
        F.lit(capacity).alias("max_cache_size"),
        utilization,
    ]


def daily_cache_usage(searches: DataFrame, capacity: int = CACHE_SIZE) -> DataFrame:
    """Return the write count, cumulative distinct keys written and end-of-day cache usage for each day with a search.

    The cache starts empty and evicts only when full, so each key's first write date is enough to derive its size.
    """
    writes = _cache_writes(searches).select(
        "cache_key", utc_day(F.col("written_at")).alias("day")
    )
    events = [
        searches.select(
            utc_day(F.col("asked_at")).alias("day"),
            F.lit(0).alias("writes"),
            F.lit(0).alias("keys"),
        ),
        writes.select("day", F.lit(1), F.lit(0)),
        writes.groupBy("cache_key")
        .agg(F.min("day").alias("day"))
        .select("day", F.lit(0), F.lit(1)),
    ]
    daily_counts = (
        reduce(DataFrame.union, events)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in ("writes", "keys")))
    )
    running_keys = F.col("running_keys")
    return with_running_totals(daily_counts, [], F.col("day"), ["keys"]).select(
        "day",
        "writes",
        running_keys.alias("keys_written"),
        *cache_usage_columns(F.least(running_keys, F.lit(capacity)), capacity),
    )


def merge_into_cache(
    cache: OutputTable, searches: DataFrame, capacity: int = CACHE_SIZE
) -> DataFrame:
    """Upsert valid rewrites and keep the ``capacity`` most recently written entries, ranked by recency.

    Entries use the event time of their search, so batches can be merged in any order.
    """
    writes = _cache_writes(searches)
    if cache.exists():
        writes = writes.unionByName(cache.read().drop("recency"))
    newest_first = [F.desc("written_at"), F.desc("query_id")]
    retained = (
        top_n_per_group(writes, ["cache_key"], newest_first, 1)
        .orderBy(*newest_first)
        .limit(capacity)
    )
    entries = F.sort_array(
        F.collect_list(F.struct("written_at", "query_id", "cache_key", "rewritten")),
        asc=False,
    )
    ranked = retained.agg(entries.alias("entries")).select(F.posexplode("entries"))
    columns = (F.col("col")[name].alias(name) for name in writes.columns)
    return cache.write(ranked.select(*columns, (F.col("pos") + 1).alias("recency")))
