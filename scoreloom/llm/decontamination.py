"""Detect benchmark contamination in pure Spark SQL, even if numbers, names or units were changed.

Texts are normalised to templates in which these values become typed slots. Sliding windows over
the document templates are hash-joined with those of the benchmark items in a single corpus scan.
Substitutions within a match must be consistent: if Ann replaces Tom, it must do so throughout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    char_length,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from scoreloom.llm.frames import stage_lookup, stage
from scoreloom.llm.skew import prefilter_by_bitmap

# Numbers that are commonly spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, weight, volume, time, currency and angle. Regular units pluralise with "s".
_REGULAR_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre
    milligram gram kilogram ounce pound ton tonne lb
    milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee peso franc degree
""".split()
_OTHER_UNITS = """
    mm cm m km inch inches foot feet ft mph kph mg g kg oz ml l sec min hr yen percent % ° $ € £ ¥
""".split()
UNITS = [*_REGULAR_UNITS, *(f"{unit}s" for unit in _REGULAR_UNITS), *_OTHER_UNITS]

# Common sentence-initial words that are not treated as names when capitalised.
OPENING_WORDS = """
    after all an and are as at before but by calculate can compute determine did do does during each
    every find for from given he her his how if in is it its let my now of on she since so solve
    suppose that the their then there these they this those to was we were what when where which
    while who why will with you
""".split()

# In scripts that are written without spaces, each letter is a token.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_WORD = r"[a-zA-Z[\p{L}\p{M}&&[^" + _UNSPACED_SCRIPTS + r"]]]++|\p{L}\p{M}*+"
_TOKEN = _WORD + r"|[0-9]++(?:[.,][0-9]++)*+|[%°$€£¥]"
_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_chars: int = 12,
) -> DataFrame:
    """Return one row per document and leaked item from ``benchmark_df`` (``item_id``, ``text``).

    Tokens are words, numbers and unit symbols; case, punctuation and whitespace are ignored. A
    window of ``window_size`` tokens matches if it has the item's template and none of its slots
    conflict with the rest of the passage. To limit false positives, the passage must retain at
    least half a window of the item's exact words, excluding numbers; otherwise only windows that
    are at least half unchanged count. An item has leaked if the matching windows cover
    ``min_tokens`` of its tokens, or all tokens of a shorter item. Null text never matches. In
    scripts without spaces, each letter is a token.

    An item shorter than a window must match in full, and may also match verbatim regardless of its
    word count. To keep trivial items such as "Yes." from matching everywhere, ``min_chars``
    characters of its tokens must be unchanged; letters in scripts without spaces count as two.

    Returns ``doc`` (the ``doc_id`` and a text hash), ``item_id``, ``matched_tokens``, ``coverage``
    (the fraction of the item matched) and ``reparameterised`` (whether any slot value changed).
    """
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    width = least(size("words"), lit(window_size))
    # Names are undetectable in all-lowercase or all-caps text, so also index without name slots.
    items_df = _build_token_windows(benchmark_df, item_key, width).union(
        _build_token_windows(benchmark_df, item_key, width, names=False)
    )
    items_df = _add_literal_keys(items_df, window_size)
    items_df = items_df.toDF(
        "item", "item_tokens", "item_start", "key", "template", "old"
    )
    items_df = stage(items_df.distinct())
    short_items_df = items_df.filter(
        (col("item_tokens") < window_size)
        & (_weighted_char_count(col("old")) >= min_chars)
    )
    if short_widths := [
        length
        for (length,) in short_items_df.select("item_tokens").distinct().collect()
    ]:
        doc_windows_df = _add_literal_keys(
            _build_token_windows(
                docs_df, _doc_key(), explode(lit([*short_widths, window_size]))
            ),
            window_size,
        )
    else:
        doc_windows_df = _build_token_windows(docs_df, _doc_key(), lit(window_size))
    doc_windows_df = doc_windows_df.selectExpr(
        "id AS doc", "start", "key", "words AS new"
    )
    doc_windows_df = stage(prefilter_by_bitmap(doc_windows_df, items_df, col("key")))

    matches_df = doc_windows_df.join(items_df, "key").withColumn(
        "shift", expr("start - item_start")
    )
    matches_df = matches_df.withColumn("tokens", _aligned_tokens())
    unchanged = F.filter("tokens", lambda token: token.old == token.new)
    matches_df = matches_df.filter(
        (col("item_tokens") >= window_size)
        | (_weighted_char_count(unchanged.old) >= min_chars)
    )
    matches_df = matches_df.withColumn(
        "evident", expr("old = new") | (2 * size(unchanged) >= window_size)
    )
    # Any number sequence matches any other. Drop passages with no other evidence before shuffling.
    evidence_df = matches_df.filter(col("evident") | exists("tokens", _is_literal))
    matches_df = prefilter_by_bitmap(
        matches_df, evidence_df, xxhash64("doc", "item", "shift")
    )
    end_position = least(col("item_start") + window_size - 1, "item_tokens")
    positions = explode(sequence("item_start", end_position))
    leaks_df = (
        _filter_consistent_windows(matches_df, window_size)
        .withColumn("place", positions)
        .groupBy("doc", "item", "item_tokens")
        .agg(
            size(collect_set("place")).cast("long").alias("matched_tokens"),
            F.max("reparameterised").alias("reparameterised"),
        )
        .filter(col("matched_tokens") >= least("item_tokens", lit(min_tokens)))
    )
    coverage = expr("matched_tokens / item_tokens AS coverage")
    return leaks_df.select(
        "doc", "item.item_id", "matched_tokens", coverage, "reparameterised"
    )


def flag_leaks(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the leaked item count ``n_items``.

    The remaining columns from ``find_leaks`` describe the longest match, with ties broken by the
    smallest ``item_id``. Rows with a null or duplicate id are each evaluated on their own text.
    Other columns of ``docs_df`` are ignored.
    """
    match_cols = ["item_id", "matched_tokens", "coverage", "reparameterised"]
    longest_match = F.min(struct(-col("matched_tokens"), *match_cols)).alias("longest")
    leak_summary_df = stage(
        leaks_df.groupBy("doc").agg(count("*").alias("n_items"), longest_match)
    )
    return (
        docs_df.select(_doc_key().alias("doc"))
        .join(leak_summary_df, "doc", "left")
        .select(
            "doc.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            *(f"longest.{col_name}" for col_name in match_cols),
        )
        .fillna(
            {
                "n_items": 0,
                "matched_tokens": 0,
                "coverage": 0.0,
                "reparameterised": False,
            }
        )
    )


def drop_contaminated_docs(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop the documents matched by ``find_leaks`` and return the remaining rows unchanged."""
    keyed_df = docs_df.select(_doc_key().alias("doc"), struct("*").alias("row"))
    return keyed_df.join(
        stage_lookup(leaks_df.select("doc").distinct()), "doc", "left_anti"
    ).select("row.*")


def _doc_key() -> Column:
    """Build a composite key that distinguishes documents even if their id is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _build_token_windows(
    texts_df: DataFrame, id_col: Column, width: Column, names: bool = True
) -> DataFrame:
    """Return one row per sliding window of tokens.

    Columns are ``id``, ``length`` (the text's token count), ``start``, ``key``, ``template``
    and ``words``.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        is_number = F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS)
        slot = when(is_number, _NUMBER).when(word.isin(UNITS), _UNIT)
        is_name = (
            (token != word) & ~word.isin(OPENING_WORDS) & token.rlike(r"^\p{Lu}\p{Ll}")
        )
        return (slot.when(is_name, _NAME) if names else slot).otherwise(word)

    tokens = regexp_extract_all("text", lit(_TOKEN), 0)
    last_start = size("words") - col("width") + 1
    starts = when((col("width") >= 1) & (last_start >= 1), sequence(lit(1), last_start))
    template = F.slice("template", "start", "width")
    return (
        texts_df.select(id_col.alias("id"), tokens.alias("tokens"))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", to_template_token))
        .withColumn("width", width)
        .withColumn("start", explode(starts))
        .select(
            "id",
            size("words").alias("length"),
            "start",
            xxhash64(template).alias("key"),
            template.alias("template"),
            F.slice("words", "start", "width").alias("words"),
        )
    )


def _add_literal_keys(windows_df: DataFrame, window_size: int) -> DataFrame:
    """Add literal-word join keys to short windows so short items match despite case changes."""
    literal_key = when(size("words") < window_size, xxhash64("words")).otherwise(
        col("key")
    )
    return windows_df.withColumn(
        "key", explode(array_distinct(array("key", literal_key)))
    )


def _weighted_char_count(words: Column) -> Column:
    return char_length(
        regexp_replace(array_join(words, ""), f"[{_UNSPACED_SCRIPTS}]", "$0$0")
    )


def _aligned_tokens() -> Column:
    """Zip a match's ``template``, ``old`` and ``new`` tokens with the item position ``place``."""
    return transform(
        arrays_zip("template", "old", "new"),
        lambda token, index: token.withField("place", col("item_start") + index),
    )


def _is_literal(token: Column) -> Column:
    """Check whether a token is unchanged, excluding numbers, which match by chance too often."""
    return (token.old == token.new) & (token.template != _NUMBER)


def _filter_consistent_windows(matches_df: DataFrame, window_size: int) -> DataFrame:
    """Keep matched windows with enough literal overlap and no slot conflicts in their passage.

    A passage is the set of windows with the same document-to-item offset, so it is never longer
    than the item. Within a passage, each value must always have the same replacement, and distinct
    names must have distinct replacements. An unchanged slot is never flagged as a conflict.
    """
    slots = F.filter("tokens", lambda token: token.template.isin(_NUMBER, _UNIT, _NAME))
    literal_positions = transform(
        F.filter("tokens", _is_literal), lambda token: token.place
    )
    passages_df = matches_df.groupBy("doc", "item", "item_tokens", "shift").agg(
        collect_set(struct("item_start", "evident")).alias("windows"),
        array_distinct(flatten(collect_set(slots))).alias("slots"),
        size(array_distinct(flatten(collect_set(literal_positions)))).alias("literals"),
    )

    def has_conflict(slot: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            same_old = other.old == slot.old
            same_new = other.new == slot.new
            return (same_old & ~same_new) | (
                same_new & ~same_old & (slot.template == _NAME)
            )

        return exists("slots", conflicts_with)

    def is_in_window(slot: Column) -> Column:
        return (slot.place - col("item_start")).between(0, window_size - 1)

    return (
        passages_df.withColumn(
            "changed", F.filter("slots", lambda slot: slot.old != slot.new)
        )
        .withColumn("faults", F.filter("changed", has_conflict))
        .select("*", inline("windows"))
        .filter((2 * col("literals") >= window_size) | col("evident"))
        .filter(~exists("faults", is_in_window))
        .withColumn("reparameterised", exists("changed", is_in_window))
    )
