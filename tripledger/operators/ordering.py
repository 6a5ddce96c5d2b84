"""Running values over ordered rows, without sending a whole sequence to one task.

A window over a whole table, or over a key that holds a third of it, runs in a single task. Here
the order is cut into nested blocks instead. A window runs inside each block, the blocks are reduced
to one total each, and the same is done to those totals until few enough are left for one window.
The rows themselves are shuffled once. Blocks follow from the values alone, so nothing is sampled
or collected, and a retried task gives the same answer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowOrder:
    """The order of a table's rows. None of the columns involved may be null.

    Attributes:
        columns: the sort key, unique within a sequence.
        blocks: integer SQL expressions that cut a sequence into ever finer consecutive blocks.
        within: the columns that tell independent sequences apart.
    """

    columns: tuple[str, ...]
    blocks: tuple[str, ...]
    within: tuple[str, ...] = ()

    @property
    def position(self) -> str:
        """The sort key as one comparable SQL value."""
        return (
            self.columns[0]
            if len(self.columns) == 1
            else f"struct({', '.join(self.columns)})"
        )

    def unpack(self, position: str) -> list[str]:
        """SQL expressions that turn a column of positions back into the sort columns."""
        return [
            (
                f"{position} AS {self.columns[0]}"
                if len(self.columns) == 1
                else f"{position}.*"
            )
        ]


def by_id(column: str, within: Sequence[str] = ()) -> RowOrder:
    """The order of a unique 64-bit integer.

    However dense or sparse the values are, a window sees at most 2^16 rows or 2^24 block totals.
    """
    blocks = (f"shiftright({column}, 40)", f"shiftright({column}, 16)")
    return RowOrder((column,), blocks, tuple(within))


# A line table is one long sequence.
LINE_ORDER = by_id("line_id")

# The records of uploaded files form one sequence per batch.
BATCH_ORDER = RowOrder(
    columns=("file_id", "record_no"),
    blocks=(*by_id("file_id").blocks, "file_id"),
    within=("batch_id",),
)


@dataclass(frozen=True)
class Fold:
    """An associative way to combine the values of earlier rows, as three SQL templates.

    Attributes:
        running: the window function over ``{value}``.
        block_total: the aggregate of a block's ``{value}``, whose rows are at ``{position}``.
        combine: the result for two neighbouring stretches, ``{earlier}`` and ``{later}``.
    """

    running: str
    block_total: str
    combine: str


LAST = Fold(
    running="last({value}, true)",
    block_total="max_by({value}, IF({value} IS NULL, NULL, {position}))",
    combine="coalesce({later}, {earlier})",
)
SUM = Fold(
    "sum({value})", "sum({value})", "coalesce({earlier} + {later}, {earlier}, {later})"
)
MAX = Fold("max({value})", "max({value})", "greatest({earlier}, {later})")


def with_preceding_aggregates(
    rows: DataFrame, order: RowOrder, **folds: Fold
) -> DataFrame:
    """For each ``column=fold``, add ``<column>_before``: the fold of all earlier non-null values.

    The result is null where there is no such value.
    """
    blocks = [f"_block{level}" for level in range(len(order.blocks))]
    # Keys known not to be null get no inferred filters, so all levels share one scan.
    keyed = rows.selectExpr(
        "*",
        *[
            f"coalesce({block}, 0) AS {name}"
            for block, name in zip(order.blocks, blocks)
        ],
    )
    nested = RowOrder(order.columns, tuple(blocks), order.within)
    return _fold_blocks(keyed, nested, folds).drop(*blocks)


def _fold_blocks(
    rows: DataFrame, order: RowOrder, folds: Mapping[str, Fold]
) -> DataFrame:
    keys = [*order.within, *order.blocks]
    window = (
        (f"PARTITION BY {', '.join(keys)} " if keys else "")
        + f"ORDER BY {', '.join(order.columns)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    inside = rows.selectExpr(
        "*",
        *[
            f"{fold.running.format(value=name)} OVER ({window}) AS {name}_before"
            for name, fold in folds.items()
        ],
    )
    if not order.blocks:
        return inside

    totals = rows.groupBy(*keys).agg(
        *[
            F.expr(
                f"{fold.block_total.format(value=name, position=order.position)} AS {name}"
            )
            for name, fold in folds.items()
        ]
    )
    block_order = RowOrder(order.blocks[-1:], order.blocks[:-1], order.within)
    incoming = _fold_blocks(totals, block_order, folds).selectExpr(
        *keys, *[f"{name}_before AS {name}_incoming" for name in folds]
    )
    combined = {
        f"{name}_before": F.expr(
            fold.combine.format(earlier=f"{name}_incoming", later=f"{name}_before")
        )
        for name, fold in folds.items()
    }
    return (
        inside.join(incoming, keys, "left")
        .withColumns(combined)
        .drop(*[f"{name}_incoming" for name in folds])
    )


def forward_fill(
    rows: DataFrame, columns: Sequence[str], order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Fill the nulls of each of the ``columns`` with its latest earlier value."""
    return (
        with_preceding_aggregates(rows, order, **dict.fromkeys(columns, LAST))
        .withColumns({name: F.coalesce(name, f"{name}_before") for name in columns})
        .drop(*[f"{name}_before" for name in columns])
    )


def with_row_number(rows: DataFrame, order: RowOrder, name: str) -> DataFrame:
    """Number the rows of each sequence from 1, in the column ``name``."""
    counted = with_preceding_aggregates(
        rows.withColumn(name, F.lit(1)), order, **{name: SUM}
    )
    return counted.withColumn(name, F.expr(f"coalesce({name}_before, 0) + 1")).drop(
        f"{name}_before"
    )
