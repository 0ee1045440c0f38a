"""Storage for job outputs: snapshots, features, models, manifest, log and reports."""
