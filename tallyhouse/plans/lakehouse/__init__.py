"""The end-to-end pipeline, from landed files to Gold, for one environment."""
