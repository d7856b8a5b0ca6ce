"""Jobs over a folder of tables: each reads its inputs, runs operators and can write results."""
