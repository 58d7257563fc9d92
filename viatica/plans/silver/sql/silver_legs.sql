-- Without the generated id, since it is open which row gets which.
SELECT * FROM legs
