"""Column expressions for repository names and logins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOT_MARKER = "[bot]"


def resolve_repo(name: Column, source_repo: Column) -> Column:
    """Return the event's repository name, even if empty, or the polled repository if it is null."""
    return F.coalesce(name, source_repo)


def repo_owner(repo: Column) -> Column:
    """Extract the possibly empty owner before the first slash, or null if there is no slash."""
    return F.when(repo.contains("/"), F.substring_index(repo, "/", 1))


def is_marked_bot(actor: Column) -> Column:
    """Check whether a login contains the bot marker, ignoring case."""
    return F.translate(actor, BOT_MARKER.upper(), BOT_MARKER).contains(BOT_MARKER)


def is_person(actor: Column) -> Column:
    """Check whether a login is non-null, non-empty and not marked as a bot."""
    return actor.isNotNull() & (actor != "") & ~is_marked_bot(actor)
