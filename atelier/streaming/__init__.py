"""The staged feed, the order fact and the report maintained from streamed order rows."""
