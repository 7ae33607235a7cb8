"""The jobs as Structured Streaming queries (``jobs``) and their run helpers (``runner``)."""
