"""Jobs on the account change feed: merging, incremental rescoring, score history and drift."""
