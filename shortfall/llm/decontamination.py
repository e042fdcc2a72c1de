"""Detect benchmark contamination in documents, including items with substituted numbers, names or units."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shortfall.llm.frames import (
    broadcast_if_small,
    index_range,
    row_key,
    text_or_empty,
    hash128,
)
from shortfall.operators.joins import lookup
from shortfall.runtime import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# A token is a word, a number, a unit symbol, or a single character of a script written without spaces.
_KANA_AND_HAN = r"\x{3040}-\x{9FFF}"
TOKEN = (
    rf"[\pL\pM&&[^{_KANA_AND_HAN}]]+|[0-9]++(?:[.,][0-9]++)*+|[%°$€£¥{_KANA_AND_HAN}]"
)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, currency and proportion. Unit names also match with a plural "s".
UNIT_SIGNS = "mm cm m km ft mph mg g kg oz lb lbs ml l sec min h hr $ € £ ¥ % °".split()
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint gallon
    second minute hour day week month year cent dollar euro percent degree
""".split()

# Common sentence-initial English words, which are not treated as names when capitalized.
SENTENCE_OPENERS = """
    after all an and are as at before but by calculate can compute did do does during each every find for from given
    he her his how if in is it its let of on she so solve suppose that the their then there these they this to was
    we were what when where which while who why with you
""".split()


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for template matching.

    A ``window`` of tokens is matched as a template if it has at least ``min_literals`` non-placeholder
    tokens. Otherwise it is matched by value, so that numeric tables do not match on structure alone.
    An item shorter than a window forms a single window. Items under ``min_item_tokens`` cannot be
    distinguished from ordinary text and never match. A document contains an item if matching windows
    cover at least ``min_tokens`` of the item's tokens, or at least a ``min_share`` fraction of them.
    """

    window: int = 8
    min_literals: int = 3
    min_item_tokens: int = 4
    min_tokens: int = 13
    min_share: float = 0.7


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Flag whether each row is ``contaminated`` with an item from the benchmark (``item_id``, ``text``).

    Both sides are normalized to templates: text is lowercased, punctuation is dropped, and numbers,
    names and units become typed placeholders. Their token windows are then joined by hash. Aligned
    windows must fill the placeholders consistently: a value repeated in the item must map to a single
    value in the document, and distinct names must stay distinct. Otherwise only unchanged windows count.

    Returns ``doc_id``, ``contaminated``, ``n_items`` and, for the item with the highest coverage,
    ``item_id``, ``coverage`` and ``reparameterised``. Ties are broken by the smallest ID, and items are
    deduplicated by text. Texts are never truncated; null and empty texts never match. Rows with null
    or duplicate IDs are each evaluated on their own text. Other columns are ignored.

    Documents with the same matching windows at the same relative offsets are evaluated only once. This
    avoids a many-to-many join explosion when many documents and items share an instruction.
    """
    return lookup(
        docs.select(row_key().alias("key")),
        _find_contaminated_docs(docs, benchmark, rules),
        ["key"],
    ).select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` marks as contaminated, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _find_contaminated_docs(docs, benchmark, rules).select("key")
    )
    keyed_docs = docs.select(struct("*").alias("row"), row_key().alias("key"))
    return lookup(keyed_docs, contaminated_keys, ["key"], "left_anti").select("row.*")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return one row per contaminated document, with ``n_items`` and the highest-coverage item as ``best``."""
    item_windows = materialize(_build_benchmark_windows(benchmark, rules))
    hits = materialize(_find_window_hits(docs, item_windows, rules))
    patterns = _hash_hit_patterns(hits)
    exemplars = patterns.groupBy("pattern").agg(F.min("key").alias("key"))
    matches = _match_benchmark_items(
        lookup(hits, exemplars, ["key"], "inner").drop("key").distinct(),
        item_windows,
        rules,
    )
    best = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    ).alias("best")
    return lookup(
        patterns,
        matches.groupBy("pattern").agg(count("*").alias("n_items"), best),
        ["pattern"],
        "inner",
    )


def _find_window_hits(
    docs: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return the document windows whose hash matches a benchmark window."""
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    ) or [rules.window]
    templates = _build_templates(
        docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    )
    doc_windows = _build_windows(
        templates.withColumn("width", explode(lit(widths))), ["key"], rules
    ).drop("width")
    return lookup(
        doc_windows,
        broadcast_if_small(item_windows.select("hash").distinct()),
        ["hash"],
        "left_semi",
    )


def _hash_hit_patterns(hits: DataFrame) -> DataFrame:
    """Hash the tokens and relative offsets of each document's hits, which fully determine its match result."""
    hit = struct("start", xxhash64("shapes", "words").alias("tokens"))
    doc_hits = hits.groupBy("key").agg(
        sort_array(collect_set(hit)).alias("marks"), F.min("start").alias("first")
    )
    relative_offsets = transform("marks.start", lambda start: start - col("first"))
    return doc_hits.select(
        "key", hash128(relative_offsets, "marks.tokens").alias("pattern")
    )


def _match_benchmark_items(
    hits: DataFrame, item_windows: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return one row per (hit pattern, benchmark item) pair that meets either coverage threshold."""
    renamed_windows = item_windows.withColumnsRenamed(
        {"start": "item_start", "words": "item_words"}
    )
    aligned = _find_consistent_positions(
        lookup(hits, renamed_windows, ["hash", "shapes"], "inner")
    )

    positions = aligned.select("*", explode("positions").alias("position")).drop(
        "positions"
    )
    token_counts = positions.groupBy("pattern", "item").agg(
        size(collect_set("position")).alias("tokens"),
        bool_or("changed").alias("reparameterised"),
    )
    candidates = token_counts.select(
        "*", "item.item_id", (col("tokens") / col("item.length")).alias("coverage")
    )
    return candidates.where(
        (col("tokens") >= rules.min_tokens) | (col("coverage") >= rules.min_share)
    )


def _build_benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    items = benchmark.groupBy(text_or_empty().alias("original")).agg(
        F.min("item_id").alias("item_id")
    )
    # Names cannot be detected in all-lowercase or all-uppercase copies, so also index each item in lowercase.
    variants = items.withColumn("text", explode(array("original", lower("original"))))
    item = struct(
        "item_id",
        xxhash64("original").alias("text_hash"),
        size("words").alias("length"),
    )
    templates = _build_templates(variants).withColumns(
        {"item": item, "width": least(size("words"), lit(rules.window))}
    )
    return _build_windows(
        templates.where(size("words") >= rules.min_item_tokens), ["item"], rules
    ).distinct()


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` (lowercased tokens) and ``shapes`` (the same tokens with placeholders)."""
    units = [*UNIT_SIGNS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]

    def mask_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word)
            & ~word.isin(SENTENCE_OPENERS)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        )
        is_number = F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS)
        return (
            when(is_number, NUMBER)
            .when(word.isin(units), UNIT)
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(TOKEN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("shapes", zip_with("tokens", "words", mask_token))
        .drop("text", "tokens")
    )


def _build_windows(
    templates: DataFrame, keys: Sequence[str], rules: MatchRules
) -> DataFrame:
    """Return every sliding window of ``width`` tokens, with the hash used as its join key."""
    start, width = col("start"), col("width")

    def get_tokens(column: str) -> list[Column]:
        return [
            when(offset < width, col(column)[start + offset])
            for offset in range(rules.window)
        ]

    literal_count = sum(
        when(~shape.startswith("<"), 1).otherwise(0) for shape in get_tokens("shapes")
    )
    template_hash = xxhash64(*get_tokens("shapes"))
    value_hash = xxhash64(*get_tokens("words"))
    window_hash = when(literal_count >= rules.min_literals, template_hash).otherwise(
        value_hash
    )
    return templates.withColumn(
        "start", explode(index_range(size("words") - width + 1))
    ).select(
        *keys,
        start,
        width,
        window_hash.alias("hash"),
        *(
            F.slice(column, start + 1, width).alias(column)
            for column in ("shapes", "words")
        ),
    )


def _find_consistent_positions(matches: DataFrame) -> DataFrame:
    """Return the item's matched token ``positions`` for each alignment of an item with a document."""
    tokens = matches.select(
        "pattern",
        "item",
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        (col("words") == col("item_words")).alias("unchanged"),
        posexplode(arrays_zip("shapes", "item_words", "words")).alias(
            "offset", "token"
        ),
    )
    position = col("item_start") + col("offset")
    is_slot = col("token.shapes").isin(NUMBER, NAME, UNIT)
    is_name = col("token.shapes") == NAME

    def count_distinct_if(condition: Column, *fields: str) -> Column:
        return size(
            collect_set(
                when(condition, struct(*(f"token.{field}" for field in fields)))
            )
        )

    one_value_per_slot = count_distinct_if(
        is_slot, "item_words", "words"
    ) == count_distinct_if(is_slot, "item_words")
    names_are_distinct = count_distinct_if(is_name, "words") == count_distinct_if(
        is_name, "item_words"
    )
    is_consistent = one_value_per_slot & names_are_distinct
    return tokens.groupBy("pattern", "item", "shift").agg(
        when(is_consistent, collect_set(position))
        .otherwise(collect_set(when(col("unchanged"), position)))
        .alias("positions"),
        (is_consistent & ~bool_and("unchanged")).alias("changed"),
    )
