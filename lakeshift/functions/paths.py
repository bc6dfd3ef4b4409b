"""Path arithmetic on storage listings, expressed as array expressions.

Prefix tests such as "path starts with location + '/'" are turned into equi-joins:
every path is expanded into its ancestors (the text before each '/'), and an
ancestor equal to the location is exactly a match. This keeps the work a hash join
instead of a range or cross join, whatever the number of locations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A data file: last segment ends in '.parquet' and no segment starts with '_' or '.'.
DATA_FILE_PATTERN = r"^(([^/_.][^/]*)?/)*[^/_.][^/]*\.parquet$"


def ancestors(path: Column, depths: list[int] | None = None) -> Column:
    """Array of every prefix of ``path`` that ends just before a '/'.

    For 'a://c@h/x/y.parquet' this gives 'a:', 'a:/', 'a://c@h' and 'a://c@h/x'.
    ``path`` starts with ``p + '/'`` exactly when ``p`` is in this array. With
    ``depths`` (numbers of '/'-separated segments), only prefixes of those depths
    are produced, which keeps the exploded listing small when the folders looked
    for all sit at a few depths.
    """
    segments = F.split(path, "/")
    if depths is not None:
        wanted = F.array(*[F.lit(int(d)) for d in sorted(set(depths))]) if depths else F.array().cast("array<int>")
        ks = F.filter(wanted, lambda k: k < F.size(segments))
    else:
        ks = F.when(F.size(segments) > 1, F.sequence(F.lit(1), F.size(segments) - 1)).otherwise(
            F.array().cast("array<int>"))
    return F.transform(ks, lambda k: F.array_join(F.slice(segments, 1, k), "/"))


def depth(folder: Column) -> Column:
    """Number of '/'-separated segments of ``folder`` (its ancestor depth)."""
    return F.size(F.split(folder, "/"))


def relative_to(path: Column, prefix: Column) -> Column:
    """Part of ``path`` after ``prefix + '/'`` (caller guarantees the prefix)."""
    return F.substring(path, F.length(prefix) + 2, F.length(path))


def is_data_file(relative: Column) -> Column:
    """True for a data file below a location, given the path relative to it."""
    return relative.rlike(DATA_FILE_PATTERN)


def folders(path: Column) -> Column:
    """Array of (folder, depth) structs for a 'scheme://authority/...' path.

    Folders are 'scheme://authority' (depth 0) and every deeper folder down to the
    parent of the last segment. Paths without '://' in their first segment give an
    empty array.
    """
    segments = F.split(path, "/")
    n = F.size(segments)
    has_scheme = path.rlike(r"^[^/]*://")
    return F.when(
        has_scheme & (n >= 4),
        F.transform(
            F.sequence(F.lit(3), n - 1),
            lambda k: F.struct(
                F.array_join(F.slice(segments, 1, k), "/").alias("folder"),
                (k - 3).alias("depth"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<folder:string,depth:int>>"))
