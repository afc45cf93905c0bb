"""possum: restaurant point-of-sale analytics on Spark.

Turns change-data-capture logs of a POS system (check documents with nested
JSON, shifts, card and gift-card transactions, pay-ins/outs and reference
entities) into versioned facts and dimensions, allocates check-level money to
items to the cent, and builds sales, tax, tender, cash, gift-card and labor
reports, accounting summaries, dashboards, partner feeds and data-quality
checks.  Every job is a function that returns a lazy DataFrame so Catalyst can
prune, push down and plan the whole pipeline at once.
"""

from possum.session import build_session, ensure_utc, settings_for_input

__all__ = ["build_session", "ensure_utc", "settings_for_input"]
