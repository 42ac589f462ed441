"""Ready-made queries, each a function of a session and a folder of captured tables.

A query wires the tables of that folder to an operator or a job and returns the result. Jobs write
to a new folder under the session's shared folder, and streaming jobs are fed by a replay. Where
SQL can state a result, a constant beside the query does so in DuckDB's dialect, and the tests
hold the two against each other.
"""
