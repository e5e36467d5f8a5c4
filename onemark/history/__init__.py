"""Register history: row versions, past merges and incoming field edits."""
