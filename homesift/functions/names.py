"""Normalize place names into join keys and extract the portal host from a URL."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def apply_aliases(name: Column, aliases: Mapping[str, str]) -> Column:
    """Map aliases to canonical names, leaving other names unchanged. Matching ignores case but not whitespace."""
    if not aliases:
        return name
    map_args = [
        F.lit(text)
        for alias, canonical in aliases.items()
        for text in (alias.lower(), canonical)
    ]
    return F.coalesce(F.create_map(*map_args)[F.lower(name)], name)


def normalize_key(name: Column) -> Column:
    """Trim spaces, collapse whitespace, remove spaces around hyphens and lowercase. Accents are preserved."""
    collapsed = F.regexp_replace(F.trim(name), r"\s+", " ")
    hyphen = F.lit("-")
    return F.lower(
        F.replace(F.replace(collapsed, F.lit(" -"), hyphen), F.lit("- "), hyphen)
    )


def district_key(district: Column, aliases: Mapping[str, str]) -> Column:
    """Build the join key used to look up a listing's district in the register.

    The final trim is needed because normalization turns a leading or trailing tab into a space.
    """
    return F.trim(normalize_key(apply_aliases(district, aliases)))


def portal_of(url: Column) -> Column:
    """Extract the lowercased host from a URL, or null if it contains no '://'."""
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, "://([^/]*)", 1)))
