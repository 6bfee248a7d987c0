from tariffmill.cli import main

main()
