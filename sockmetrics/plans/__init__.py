"""The shop's metrics as DataFrame -> DataFrame jobs over the ledger."""
