"""Reading and checking raw deliveries and source listings."""
