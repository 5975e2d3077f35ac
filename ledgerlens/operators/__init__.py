"""DataFrame operators: decoding, staging, supply, activity, wallets, ranking,
concentration, compliance, data-quality checks, block ranges and ledger merges."""
