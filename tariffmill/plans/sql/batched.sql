-- The screened rows with their batch.
-- uses: screened, number_records
SELECT s.*, n.batch_start, n.run_batch FROM screened s JOIN number_records n USING (file_no, line_no)
