"""Star-schema warehouse for a music streaming service, built on Spark.

The package turns the player's event log and the song catalog into a star
schema (one fact table, four dimensions), checks the result, stores it in
layouts that make later reads cheap, and answers the analytical questions a
data team asks of it.  Every transformation is a DataFrame function so that
Catalyst plans, prunes and pushes down the work; nothing is collected to the
driver apart from small, size-bounded control tables.
"""

__all__ = ["specs", "session"]
