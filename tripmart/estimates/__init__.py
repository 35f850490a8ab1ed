"""Fast approximate queries with stated error bounds, using sketches and sampling."""
