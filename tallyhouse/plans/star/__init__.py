"""The star schema: payment facts with their customer, merchant and date dimensions."""
