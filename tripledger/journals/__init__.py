"""Transform statement lines into payable, tax and detail postings."""
