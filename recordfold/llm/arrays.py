"""Column expressions on arrays that are evaluated once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def shifted(array: Column, step: int) -> Column:
    """The array without its first ``step`` elements."""
    return F.slice(array, F.lit(step + 1), F.greatest(F.size(array) - step, F.lit(0)))


def run_names(ids: Column, length: int) -> Column:
    """For each position the name of the run of ``length`` ids that begins there.

    Names of longer runs come from pairs of names of shorter ones (prefix doubling). Runs that
    would pass the end of the array have no name.
    """

    def joined(step: int) -> Callable[[Column], Column]:
        def join(names: Column) -> Column:
            pairs = F.zip_with(names, shifted(names, step), lambda a, b: F.xxhash64(a, b))
            return F.slice(pairs, F.lit(1), F.greatest(F.size(names) - step, F.lit(0)))

        return join

    names, depth = ids, 1
    while depth < length:
        step = min(depth, length - depth)
        names = bound(names, joined(step))
        depth += step
    return names
