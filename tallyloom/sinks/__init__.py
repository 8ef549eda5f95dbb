"""Writers for datasets, CSV shards, workbooks and JSON documents."""
