"""End-to-end study pipelines, from inputs to stored outputs."""
