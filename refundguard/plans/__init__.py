"""Jobs over a table folder: each function takes a session and the folder
holding the ledger and account tables and returns a DataFrame."""
