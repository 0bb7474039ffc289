"""Sources: landed tables, CSV drops, the sales topic, JDBC polls and SOAP responses."""
