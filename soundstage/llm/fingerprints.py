"""Document fingerprints that show how much two versions differ.

A text is a set of paragraphs: its lines, of which long ones are cut at the first
sentence end after 240 characters, or after 300 at the latest.  Each paragraph's digest is XORed into three cells of an
invertible Bloom lookup table.  XORing the tables of two versions cancels what
they share; peeling the cells that hold a single digest recovers the rest.  If
peeling gets stuck, the comparison is retried with larger tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAGRAPH = r"[^\n]{1,240}[^.!?\n]{0,60}[.!?]*|\n+"
#: Cells of each of a page's three parts; a table is one or more pages.
PART = 16
#: Differing digests that a page is planned for, far below what its cells can hold.
LOAD = 12
#: Peeling rounds; a page that can be emptied takes about half of them.
ROUNDS = 12


def paragraphs(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; none for null.

    The lower 20 bits check the others, so that a cell with several digests isn't
    mistaken for a single one.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: _checked(F.xxhash64(p))))


def _checked(digest: Column) -> Column:
    upper = F.shiftleft(F.shiftrightunsigned(digest, 20), 20)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(upper), 44))


def _let(value: Column, use) -> Column:
    """`use(value)`, computing `value` once."""
    return F.transform(F.array(value), use)[0]


def _xor(cells: Column, digests: Column, at: int) -> Column:
    """The cells of a page's part `at`, each XORed with the digests that belong there."""
    place = lambda x: F.shiftrightunsigned(x, 20 + 4 * at).bitwiseAND(F.lit(PART - 1))
    held = lambda cell, i: F.aggregate(digests, cell, lambda all_, x: F.when(place(x) == i, all_.bitwiseXOR(x)).otherwise(all_))
    return F.transform(F.slice(cells, at * PART + 1, PART), held)


def table(digests: Column) -> Column:
    """One page of cells for a set of digests."""
    empty = F.array_repeat(F.lit(0).cast("long"), 3 * PART)
    return F.concat(*[_xor(empty, digests, at) for at in range(3)])


def peel(cells: Column) -> Column:
    """The digests that a page still holds, or null if peeling gets stuck."""
    single = lambda c: (c != 0) & (_checked(c) == c)

    def step(state: Column) -> Column:
        def take(found: Column) -> Column:
            cells = F.concat(*[_xor(state["cells"], found, at) for at in range(3)])
            return F.struct(cells.alias("cells"), F.concat(state["found"], found).alias("found"))

        return _let(F.array_distinct(F.filter(state["cells"], single)), lambda found: F.when(F.size(found) > 0, take(found)).otherwise(state))

    left = lambda state: F.exists(state["cells"], lambda c: c != 0)
    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda state, _: F.when(left(state), step(state)).otherwise(state),
        lambda state: F.when(~left(state), state["found"]),
    )


def _subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def _paged(a: Column, b: Column, pages: Column, seed: int) -> Column:
    """The differing digests by tables of several pages, or null if one page gets stuck."""
    page_of = lambda x: F.pmod(F.shiftrightunsigned(x, 32 + seed), pages)
    on = lambda digests, page: _let(F.filter(digests, lambda x: page_of(x) == page), table)
    each = F.transform(F.sequence(F.lit(0).cast("long"), pages - 1), lambda p: peel(_subtract(on(a, p), on(b, p))))
    return _let(each, lambda found: F.when(~F.exists(found, lambda x: x.isNull()), F.flatten(found)))


def differences(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """The digests that only one of two paragraph sets holds.

    First from the two one-page tables; then, if these are too small, from tables
    with room for every digest, and from twice as large ones.  Should even they
    get stuck, the sets themselves are compared, so the result is always exact.
    """
    pages = F.ceil((F.size(a) + F.size(b)) / F.lit(LOAD)).cast("long")
    return F.coalesce(
        peel(_subtract(table_a, table_b)),
        _paged(a, b, pages, 0),
        _paged(a, b, pages * 2 + 1, 3),
        F.array_union(F.array_except(a, b), F.array_except(b, a)),
    )


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """Shared paragraphs over all paragraphs of two sets, 0 to 1; 1 for two empty sets."""
    every = F.size(a) + F.size(b)
    return F.when(every == 0, 1.0).otherwise(_let(F.size(differing), lambda n: (every - n) / (every + n)))


def fingerprint(digests: Column, cells: Column) -> Column:
    """A one-page table as text: the number of digests, then the cells, in hexadecimal."""
    return F.concat(F.lpad(F.hex(F.size(digests)), 8, "0"), F.concat_ws("", F.transform(cells, lambda c: F.lpad(F.hex(c), 16, "0"))))


def with_next(docs: DataFrame, columns: list[str], bits: int = 10) -> DataFrame:
    """`docs` with `next`: those columns of the row with the next smaller doc_id.

    The row with the smallest gets the row with the largest; null ids come last.
    Rows are ordered in buckets of 2**bits ids.  Only each bucket's first row is
    compared beyond it, through windows over at most 2**20 ids or buckets.
    """
    row = F.struct(*columns)
    tie = F.xxhash64(*columns)
    order = Window.partitionBy("__bucket").orderBy(F.desc_nulls_last("doc_id"), tie)
    placed = docs.withColumn("__bucket", F.coalesce(F.shiftright(F.col("doc_id").cast("long"), bits), F.lit(-(1 << 62))))
    placed = placed.withColumn("next", F.lead(row).over(order)).withColumn("__place", F.row_number().over(order))
    heads = placed.where("__place = 1").select(F.col("__bucket").alias("following"), row.alias("__first"))
    link = _following(docs.select(F.coalesce(F.shiftright(F.col("doc_id").cast("long"), bits), F.lit(-(1 << 62))).alias("key")).distinct())
    last = placed.where("next is null").join(link, F.col("__bucket") == F.col("key")).join(heads, "following")
    last = last.withColumn("next", F.col("__first"))
    return placed.where("next is not null").select(*docs.columns, "next").unionByName(last.select(*docs.columns, "next"))


def _following(keys: DataFrame, depth: int = 2) -> DataFrame:
    """For each of some distinct numbers `key` the next smaller one, `following`; the greatest for the smallest."""
    if depth == 0:
        every = Window.orderBy(F.desc("key"))  # at most 2**14 rows are left here
        around = F.max("key").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return keys.withColumn("following", F.coalesce(F.lead("key").over(every), around))
    upper = F.shiftright("key", 20)
    inner = keys.withColumn("upper", upper).withColumn("following", F.lead("key").over(Window.partitionBy(upper).orderBy(F.desc("key"))))
    firsts = keys.groupBy(upper.alias("key")).agg(F.max("key").alias("first"))
    beyond = _following(firsts.select("key"), depth - 1).select(F.col("key").alias("upper"), F.col("following").alias("next_upper"))
    beyond = beyond.join(firsts.select(F.col("key").alias("next_upper"), "first"), "next_upper").select("upper", "first")
    return inner.join(beyond, "upper").select("key", F.coalesce("following", "first").alias("following"))
