"""Identifier formats and deterministic hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName

SHORT_ID_LENGTH = 25
WEB_PLATFORM = 3


def short_id(full_id: ColumnOrName) -> Column:
    """Truncate an account or user id to the format reported by the mobile apps."""
    return F.substring(full_id, 1, SHORT_ID_LENGTH)


def public_id(user_id: Column, platform: Column) -> Column:
    """Return the user id used by the stores: the full id on web, the short id on other platforms."""
    return F.when(platform == WEB_PLATFORM, user_id).otherwise(short_id(user_id))


def spellings(user_id: ColumnOrName) -> Column:
    """Return an array of the distinct forms of a user id (full and short) that may appear in a feed."""
    return F.array_distinct(F.array(user_id, short_id(user_id)))


def normalize_guid(guid: ColumnOrName) -> Column:
    """Lowercase a GUID and remove its dashes for use as a join key."""
    return F.replace(F.lower(guid), F.lit("-"), F.lit(""))


def percent_bucket(identifier: ColumnOrName, salt: str = "") -> Column:
    """Hash the id and salt into a deterministic bucket from 0 to 99, reproducible with any SHA-256 tool."""
    digest = F.sha2(F.concat(identifier, F.lit(salt)), 256)
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def content_hash(*columns: ColumnOrName) -> Column:
    """Hash the column values, distinguishing null from empty and preserving column boundaries."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)
