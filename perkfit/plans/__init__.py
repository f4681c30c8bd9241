"""Jobs: each composes operators over the raw tables found under a base folder."""
