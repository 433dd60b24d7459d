"""Load batches into tables, individually or as a series."""
