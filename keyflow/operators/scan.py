"""Keyed running aggregates in arrival order, safe for hot keys.

``keyed_scan`` gives every row the state of its key just before and just
after the row: running counts, sums and maxima in a fixed arrival order.
This is what a per-record upsert or retract stream needs.

A single window partitioned by key would put all rows of a key into one
task, and one key may hold a large share of all rows.  Instead the arrival
order is cut into a hierarchy of *chunks* (for example a 4,096-line piece of
a file, then 1,024 files, then 1,048,576 files):

1. Rows get their running state *within* their (key, finest chunk) group
   through a window.  Such a group never holds more rows than a chunk.
2. Each level is summarised per (key, chunk) with a partial aggregate, so
   the data shrinks before it is shuffled.
3. Per level, an exclusive prefix over the chunks inside each parent chunk
   gives the carry from earlier chunks; at the top, the prefix runs over the
   top-level chunks of the key, which are few.
4. Carries are folded down the hierarchy with joins on small tables, and
   finally joined to the rows on (key, finest chunk), the partitioning the
   row window already produced, so the rows are shuffled once.

Every window partition is bounded by the chunk fan-out, whatever the key
distribution, and no step gathers a key's rows in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_scan_key"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output name, kind and input column.

    ``count`` counts non-NULL inputs, ``sum`` adds them (NULL counts as 0),
    ``max`` keeps the largest non-NULL input (NaN ranks above every number).
    A ``column`` of None counts rows.
    """

    name: str
    kind: str
    column: str | None


_ROWS = Agg("_rows", "count", None)


def _local(kind: str, col: Column, frame) -> Column:
    if kind == "count":
        return F.count(col).over(frame)
    if kind == "sum":
        return F.coalesce(F.sum(col).over(frame), F.lit(0))
    if kind == "max":
        return F.max(col).over(frame)
    raise ValueError(kind)


def _partial(kind: str, col: Column) -> Column:
    if kind == "count":
        return F.count(col)
    if kind == "sum":
        return F.coalesce(F.sum(col), F.lit(0))
    return F.max(col)


def _merge(kind: str, col: str) -> Column:
    """Combine already-aggregated partials of a lower level."""
    if kind in ("count", "sum"):
        return F.sum(col)
    return F.max(col)


def _merge_window(kind: str, col: str, frame) -> Column:
    if kind in ("count", "sum"):
        return F.coalesce(F.sum(col).over(frame), F.lit(0))
    return F.max(col).over(frame)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("count", "sum"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    return F.greatest(carry, local)


def keyed_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    levels: list[list[Column]],
    aggs: list[Agg],
    before: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key in arrival order.

    Args:
        df: input rows.
        keys: grouping columns; NULL is a key of its own.
        order: columns giving a unique arrival order.
        levels: chunkings of the arrival order, finest first.  Each level is
            a list of expressions; rows of one finest chunk must be adjacent
            in arrival order, each chunk must lie inside one chunk of the next
            level, and ordering chunks by their expressions must follow the
            arrival order.
        aggs: the running aggregates.
        before: where earlier rows left off, one row per key: the keys,
            ``key_rows`` (their number) and each aggregate by its name.

    Returns:
        ``df`` plus, for each aggregate, ``name`` (state after the row) and
        ``name_prev`` (state before it), and ``key_rows_prev``, the number
        of earlier rows of the same key (0 for a key's first row).
    """
    if not levels:
        raise ValueError("keyed_scan needs at least one chunk level")
    specs = [_ROWS] + list(aggs)
    level_names = [[f"_scan_l{i}_{j}" for j in range(len(lv))] for i, lv in enumerate(levels)]
    all_level_cols = [n for names in level_names for n in names]

    base = df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))
    for names, exprs in zip(level_names, levels):
        for n, e in zip(names, exprs):
            base = base.withColumn(n, e)
    # Each value crosses the network once: keys inside KEY, and a counted column as a flag.
    inputs = []
    for i, s in enumerate(specs):
        if s.kind == "count" and s.column:
            base = base.withColumn(f"_scan_a{i}", F.when(F.col(s.column).isNotNull(), F.lit(1)))
            inputs.append(F.col(f"_scan_a{i}"))
        else:
            inputs.append(F.col(s.column) if s.column else F.lit(1))
    needed = {*order, *[s.column for s in specs if s.kind != "count"]}
    packed = [k for k in keys if k not in needed]
    base = base.drop(*packed)

    # 1. Running state inside (key, finest chunk).
    w = Window.partitionBy(KEY, *level_names[0]).orderBy(*order)
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    local = base
    for i, s in enumerate(specs):
        local = local.withColumn(f"_scan_in{i}", _local(s.kind, inputs[i], incl))
        local = local.withColumn(f"_scan_ex{i}", _local(s.kind, inputs[i], excl))

    # 2. Partials per (key, chunk) at every level.  The finest level is a
    # partial (map-side) aggregation of the input, so only one row per key
    # and chunk and map task crosses the network for it; the rows themselves
    # are shuffled once, for the window above.
    partials = [
        base.groupBy(KEY, *all_level_cols).agg(
            *[_partial(s.kind, inputs[i]).alias(f"_scan_p{i}") for i, s in enumerate(specs)]
        )
    ]
    for lv in range(1, len(levels)):
        upper = [n for names in level_names[lv:] for n in names]
        partials.append(
            partials[-1]
            .groupBy(KEY, *upper)
            .agg(*[_merge(s.kind, f"_scan_p{i}").alias(f"_scan_p{i}") for i, s in enumerate(specs)])
        )

    # 3. Exclusive prefix of each chunk inside its parent (top: inside the key).
    def prefix(lv: int) -> DataFrame:
        parent = level_names[lv + 1] if lv + 1 < len(levels) else []
        frame = (
            Window.partitionBy(KEY, *parent)
            .orderBy(*level_names[lv])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cols = [KEY] + [n for names in level_names[lv:] for n in names]
        return partials[lv].select(
            *cols,
            *[_merge_window(s.kind, f"_scan_p{i}", frame).alias(f"_scan_c{i}") for i, s in enumerate(specs)],
        )

    # 4. Fold carries down: a chunk's carry adds its parent's total carry, and
    # the top chunks' carries what came before all rows.
    carry = prefix(len(levels) - 1)
    if before is not None:
        names = ["key_rows"] + [a.name for a in aggs]
        earlier = before.select(F.struct(*keys).alias(KEY), *[F.col(n).alias(f"_scan_b{i}") for i, n in enumerate(names)])
        carry = carry.join(earlier, KEY, "left").select(
            KEY, *level_names[-1], *[_combine(s.kind, F.col(f"_scan_b{i}"), F.col(f"_scan_c{i}")).alias(f"_scan_c{i}") for i, s in enumerate(specs)]
        )
    for lv in range(len(levels) - 2, -1, -1):
        here = prefix(lv)
        parent_keys = [KEY] + [n for names in level_names[lv + 1:] for n in names]
        up = carry.select(
            *parent_keys, *[F.col(f"_scan_c{i}").alias(f"_scan_u{i}") for i in range(len(specs))]
        )
        carry = here.join(up, parent_keys, "inner").select(
            *([KEY] + [n for names in level_names[lv:] for n in names]),
            *[
                _combine(s.kind, F.col(f"_scan_u{i}"), F.col(f"_scan_c{i}")).alias(f"_scan_c{i}")
                for i, s in enumerate(specs)
            ],
        )

    carry0 = carry.select(KEY, *level_names[0], *[f"_scan_c{i}" for i in range(len(specs))])
    joined = local.join(carry0, [KEY, *level_names[0]], "inner")

    out_cols = [F.col(KEY)[c].alias(c) if c in packed else F.col(c) for c in df.columns]
    for i, s in enumerate(specs):
        c = F.col(f"_scan_c{i}")
        if s is _ROWS:
            out_cols.append(_combine(s.kind, c, F.col(f"_scan_ex{i}")).alias("key_rows_prev"))
            continue
        out_cols.append(_combine(s.kind, c, F.col(f"_scan_in{i}")).alias(s.name))
        out_cols.append(_combine(s.kind, c, F.col(f"_scan_ex{i}")).alias(f"{s.name}_prev"))
    return joined.select(*out_cols)


# --- Chunk hierarchies of the arrival orders used by the jobs ---------------

# Largest number of chunks one window partition may hold at any level.
FANOUT = 4096

# Bits of the number of rows in a finest chunk: at least, and at most.
CHUNK_BITS = 12, 22


def chunk_bits(rows: int) -> int:
    """Size of the finest chunks, as a power of two, for so many rows.

    There are at least 16 of them, so that a frequent key is spread over tasks.  More than needed
    would leave few rows of a key in each, and as many sums per key and chunk as rows.
    """
    low, high = CHUNK_BITS
    return min(max((rows >> 4).bit_length() - 1, low), high)


def numeric_levels(
    prefix: list[Column], position: Column, span: int, parts: int = 1, first_shift: int = 12, step: int = 10
) -> list[list[Column]]:
    """Chunks of a numeric position, optionally inside a prefix (a partition).

    The finest level groups 2**first_shift consecutive positions; each level
    above groups 2**step chunks of the one below.  Levels are added only
    while a key could touch more than ``FANOUT`` chunks at the top, given
    ``span`` (largest position range within a prefix value) and ``parts``
    (number of prefix values), so small inputs run one level and large ones
    stay bounded.  Once a prefix value is one chunk, further levels group
    2**step prefix values, by the first prefix column, a number.
    """
    shifts = [first_shift]
    while span >> shifts[-1] > 0 and parts * ((span >> shifts[-1]) + 1) > FANOUT:
        shifts.append(shifts[-1] + step)
    levels, group = shift_levels(prefix, position, shifts), 0
    while parts * ((span >> shifts[-1]) + 1) >> group > FANOUT:
        group += step
        levels.append([F.shiftright(prefix[0], group)])
    return levels


def shift_levels(prefix: list[Column], position: Column, shifts) -> list[list[Column]]:
    """Chunk levels of 2**shift consecutive positions, for the given shifts."""
    return [prefix + [F.shiftright(position, s)] for s in shifts]


def position_span(df: DataFrame, position: str, prefix: list[str] | None = None) -> tuple[int, int]:
    """(number of prefix values, largest position range within one of them)."""
    prefix = prefix or []
    if prefix:
        ranges = df.groupBy(*prefix).agg((F.max(position) - F.min(position)).alias("_r"))
        row = ranges.agg(F.count("*").alias("n"), F.max("_r").alias("r")).first()
    else:
        row = df.agg(F.lit(1).alias("n"), (F.max(position) - F.min(position)).alias("r")).first()
    return int(row["n"] or 1), int(row["r"] or 0)


def line_levels(file: Column, line_no: Column, n_files: int, last_line: int, lines_shift: int = 12) -> list[list[Column]]:
    """Chunks of 4,096 lines, and of 1,024 of the chunks below while files of up to
    ``last_line`` lines could exceed ``FANOUT`` chunks and are more than one each."""
    shifts = [lines_shift]
    while last_line >> shifts[-1] > 0 and n_files * ((last_line >> shifts[-1]) + 1) > FANOUT:
        shifts.append(shifts[-1] + 10)
    return shift_levels([file], line_no, shifts)


def file_levels(
    file_ordinal: Column, line_no: Column, n_files: int, last_line: int = 0, lines_shift: int = 12
) -> list[list[Column]]:
    """Chunks of (file, line) order: pieces of files, then runs of files.

    File ordinals grow with the path but are not dense (a sorted partition's
    index sits in the high bits), so each run level groups 1,024 ordinals;
    runs are added while the files could exceed ``FANOUT`` chunks per key.
    """
    levels = line_levels(file_ordinal, line_no, n_files, last_line, lines_shift)
    shift, top = 0, n_files
    while top > FANOUT:
        shift += 10
        levels.append([F.shiftright(file_ordinal, shift)])
        top = (n_files >> shift) + 1 + (n_files >> 20)
    return levels


def file_run_levels(file_ordinal: Column, n_files: int) -> list[list[Column]]:
    """Chunks of file order alone (rows already one per file and key)."""
    levels = [[F.shiftright(file_ordinal, 10)]]
    shift = 10
    while (n_files >> shift) + 1 + (n_files >> 20) > FANOUT:
        shift += 10
        levels.append([F.shiftright(file_ordinal, shift)])
    return levels


def totals_after(states: DataFrame, keys: list[str], aggs: list[Agg]) -> DataFrame:
    """Where the rows of a scan leave off, as the ``before`` of the next: counts and maxima only grow."""
    return states.groupBy(*keys).agg((F.max("key_rows_prev") + 1).alias("key_rows"), *[F.max(a.name).alias(a.name) for a in aggs])
