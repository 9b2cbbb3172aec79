"""Text keys that link the campaign tables.

The lookups are kept by hand in spreadsheets, so their ids arrive as text,
sometimes float-typed (``512345.0``). These helpers derive the join keys the
reports use, as native string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_float_suffix(x: Column | str) -> Column:
    """Remove one trailing ``.0`` that a float-typed export adds to an id."""
    c = _col(x)
    return F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)


def dataset_key(pub_id: Column | str, source_code: Column | str) -> Column:
    """Dataset key of a data source: pub id before its first ``.``, ``_``, source code.

    ``concat`` (not ``concat_ws``) so that a NULL part makes the key NULL; no
    trimming, so a leading space stays in the key.
    """
    return F.concat(F.substring_index(_col(pub_id), ".", 1), F.lit("_"), _col(source_code))


def pub_id_account(pub_id: Column | str) -> Column:
    """Account id of a data source: its pub id cut before the first ``.``."""
    return F.substring_index(_col(pub_id), ".", 1)


def campaign_offer_id(campaign_id: Column | str) -> Column:
    """Offer id written at the start of a campaign id: text before the first ``-``.

    The whole text when there is no ``-``; spaces are kept.
    """
    return F.substring_index(_col(campaign_id), "-", 1)


def offer_id_text(offer_id: Column | str) -> Column:
    """An integer offer id written in decimal, for comparison with text ids."""
    return _col(offer_id).cast("long").cast("string")


def is_ascii_digits(token: Column | str) -> Column:
    """True when the token is one or more ASCII digits 0-9 and nothing else.

    ``\\z`` anchors at the very end; ``$`` would also accept a trailing newline.
    """
    return _col(token).rlike(r"^[0-9]+\z")


def split_offer_list(ids: Column | str) -> Column:
    """Split a raw offer-id list: dots become commas, outer commas go, split on commas.

    Spaces are kept, so ``'4, 5'`` gives the tokens ``'4'`` and ``' 5'``.
    """
    return F.split(F.btrim(F.translate(_col(ids), ".", ","), F.lit(",")), ",", -1)


def is_dkim_sql(message: str) -> str:
    """SQL text of :func:`is_dkim`."""
    return f"coalesce(contains(lower({message}), 'dkim'), false)"


def is_dkim(message: Column | str) -> Column:
    """DKIM warm-up drop: the message contains ``dkim`` in any letter case.

    A NULL message counts as production.
    """
    if isinstance(message, str):
        return F.expr(is_dkim_sql(message))
    return F.coalesce(F.lower(_col(message)).contains("dkim"), F.lit(False))
