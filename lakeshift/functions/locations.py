"""Parsing of storage locations and derivation of relocated targets.

A location looks like ``scheme://container@account.host/path``. The target of a
location keeps scheme, account, host and the full path, moves it under the target
container and makes the old container the first folder:
``abfss://raw@acct.dfs.example.net/a/b`` becomes
``abfss://new@acct.dfs.example.net/raw/a/b``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string pattern of a container location: scheme, container, account, host, path.
LOCATION_PATTERN = r"^([a-z0-9]+)://([^@/]+)@([^./]+)\.([^/]+)(/.*)?$"


def location_parts(location: Column) -> Column:
    """Struct of scheme, container, account, host, path and parsed.

    On no match (``s3://``, ``dbfs:/``, ``''`` or NULL) the five parts are NULL and
    ``parsed`` is false (NULL for a NULL location).
    """
    ok = location.rlike(LOCATION_PATTERN)

    def group(i: int) -> Column:
        return F.when(ok, F.regexp_extract(location, LOCATION_PATTERN, i))

    return F.struct(
        group(1).alias("scheme"),
        group(2).alias("container"),
        group(3).alias("account"),
        group(4).alias("host"),
        group(5).alias("path"),
        ok.alias("parsed"),
    )


def is_under_container(parts: Column, container: str) -> Column:
    """True when the parsed location already lives in ``container`` (any case)."""
    return parts["parsed"] & (F.lower(parts["container"]) == F.lower(F.lit(container)))


def target_from_parts(parts: Column, target_container: str) -> Column:
    """Relocated location, or NULL when unparsed or already under the target."""
    target = F.concat(
        parts["scheme"], F.lit("://"), F.lit(target_container), F.lit("@"),
        parts["account"], F.lit("."), parts["host"], F.lit("/"),
        parts["container"], parts["path"],
    )
    return F.when(parts["parsed"] & ~is_under_container(parts, target_container), target)


def target_location(location: Column, target_container: str) -> Column:
    """Relocated location of ``location`` (see :func:`target_from_parts`)."""
    return target_from_parts(location_parts(location), target_container)


def first_folder(path: Column) -> Column:
    """First segment of a location path ('/raw/a/b' gives 'raw'); NULL for ''."""
    return F.when(path != "", F.regexp_extract(path, r"^/([^/]*)", 1))
