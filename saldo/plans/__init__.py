"""Jobs: loads, mart runs, report export/import, each writing catalog tables."""
