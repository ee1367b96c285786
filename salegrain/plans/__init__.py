"""Jobs over a landed folder, the versioned table store and SQL restatements of each job."""
