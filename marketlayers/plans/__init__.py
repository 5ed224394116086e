"""Jobs with side effects: catalog layers, table loads, the gold refresh and the named queries."""
