"""The batch job and ready-made queries over a folder of tables."""
