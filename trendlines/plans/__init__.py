"""The jobs: each a function of (spark, folder of tables) returning a DataFrame, with its DuckDB SQL beside it."""
