"""DataFrame-to-DataFrame operators over the ledger, the registry and the logs."""
