"""Warehouse outputs: public views, nested documents, exports and database copies."""
