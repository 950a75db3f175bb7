"""Jobs: whole queries over a folder of raw exports, and multi-table runs."""
