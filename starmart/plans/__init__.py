"""The sales warehouse, put together from the operators.

Every package here has a ``jobs`` module, whose functions take a session and a source folder and
return a DataFrame, and a ``sql`` module that states the same results in DuckDB SQL for the tests.
"""
