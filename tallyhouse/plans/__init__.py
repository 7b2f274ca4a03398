"""Query plan utilities: lineage truncation, concurrent actions and views."""
