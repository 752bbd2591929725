"""Table loading, text-line parsing with quarantine, and data generators."""
