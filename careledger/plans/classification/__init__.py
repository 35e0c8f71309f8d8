"""Care level classification: the published rule cascade, its variants, and rule coverage reports."""
